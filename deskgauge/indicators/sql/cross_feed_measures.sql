-- The numbers in the stored tables that need several feeds.
-- uses: risky_users, sentiment_tech_correlation, sentiment_by_department, sentiment_by_job_title
-- uses: sentiment_by_device_model, sentiment_by_date
SELECT table_name, group_key, date, unnest(map_keys(measures)) AS measure,
       unnest(map_values(measures)) AS amount
FROM (
    SELECT 'risky_users', user_id, date,
           MAP {'score_risk': score_risk::DOUBLE}
    FROM (SELECT user_id, date, max(score_risk) AS score_risk FROM risky_users GROUP BY ALL)
    UNION ALL
    SELECT 'sentiment_tech_correlation', user_id, date,
           MAP {'total_active_days': total_active_days::DOUBLE, 'cpu_usage': cpu_usage::DOUBLE,
                'ram_usage': ram_usage::DOUBLE}
    FROM sentiment_tech_correlation
    QUALIFY row_number() OVER (
        PARTITION BY user_id, date ORDER BY cpu_usage DESC, model, os, total_active_days, ram_usage
    ) = 1
    UNION ALL
    SELECT 'sentiment_by_department', "group", date,
           MAP {'avg_sentiment_score': avg_sentiment_score::DOUBLE}
    FROM sentiment_by_department
    UNION ALL
    SELECT 'sentiment_by_job_title', "group", date,
           MAP {'avg_sentiment_score': avg_sentiment_score::DOUBLE}
    FROM sentiment_by_job_title
    UNION ALL
    SELECT 'sentiment_by_device_model', "group", date,
           MAP {'avg_sentiment_score': avg_sentiment_score::DOUBLE}
    FROM sentiment_by_device_model
    UNION ALL
    SELECT 'sentiment_by_date', '', date,
           MAP {'avg_sentiment_score': avg_sentiment_score::DOUBLE}
    FROM sentiment_by_date
) AS tables (table_name, group_key, date, measures)
WHERE group_key IS NOT NULL AND date IS NOT NULL
