-- The text fields of every application record in the CSV exports.
-- uses: csv_records
SELECT
    file_id,
    NULL::BIGINT AS msg_offset,
    arrived_at,
    nullif(cells[list_position(header, 'id')], '') AS id,
    nullif(cells[list_position(header, 'name')], '') AS name,
    nullif(cells[list_position(header, 'compagny')], '') AS compagny,
    nullif(cells[list_position(header, 'description')], '') AS description,
    nullif(cells[list_position(header, 'platform')], '') AS platform,
    nullif(cells[list_position(header, 'storage_policy')], '') AS storage_policy,
    nullif(cells[list_position(header, 'first_seen')], '') AS first_seen,
    nullif(cells[list_position(header, 'last_seen')], '') AS last_seen,
    nullif(cells[list_position(header, 'total_active_days')], '') AS total_active_days,
    nullif(cells[list_position(header, 'database_usage')], '') AS database_usage,
    nullif(cells[list_position(header, 'crash_rate')], '') AS crash_rate,
    nullif(cells[list_position(header, 'cpu_consumption')], '') AS cpu_consumption,
    nullif(cells[list_position(header, 'ram_consumption')], '') AS ram_consumption,
    nullif(cells[list_position(header, 'user_id')], '') AS user_id,
    nullif(cells[list_position(header, 'record_date')], '') AS record_date,
    nullif(cells[list_position(header, 'year')], '') AS year,
    nullif(cells[list_position(header, 'month')], '') AS month
FROM csv_records
WHERE feed = 'applications'
