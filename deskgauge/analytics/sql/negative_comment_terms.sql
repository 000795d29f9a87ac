-- The terms of negative comments and how many comments hold them. DuckDB lower-cases letter by
-- letter, so the dotted capital I and the final sigma are handled first.
-- uses: final_responses
WITH lowered AS (
    SELECT sentiment_id, score_sentiment,
           lower(regexp_replace(replace(comment, 'İ', 'i' || chr(775)),
                                '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text
    FROM final_responses
    WHERE score_sentiment IS NOT NULL
)
SELECT term, count(*) AS comments, count(*) FILTER (score_sentiment <= 2) AS negative_comments,
       negative_comments / comments AS negative_share
FROM (
    SELECT DISTINCT sentiment_id, score_sentiment,
           unnest(regexp_extract_all(text, '[\pL\pM]+')) AS term
    FROM lowered
)
GROUP BY term
HAVING negative_comments > 0
