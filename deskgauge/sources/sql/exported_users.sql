-- The text fields of every user record in the CSV exports.
-- uses: csv_records
SELECT
    file_id,
    NULL::BIGINT AS msg_offset,
    arrived_at,
    nullif(cells[list_position(header, 'id')], '') AS id,
    nullif(cells[list_position(header, 'user_name')], '') AS user_name,
    nullif(cells[list_position(header, 'full_name')], '') AS full_name,
    nullif(cells[list_position(header, 'department')], '') AS department,
    nullif(cells[list_position(header, 'job_title')], '') AS job_title,
    nullif(cells[list_position(header, 'first_seen')], '') AS first_seen,
    nullif(cells[list_position(header, 'last_seen')], '') AS last_seen,
    nullif(cells[list_position(header, 'total_active_days')], '') AS total_active_days,
    nullif(cells[list_position(header, 'number_of_days_since_last_seen')], '')
        AS number_of_days_since_last_seen,
    nullif(cells[list_position(header, 'seen_on_windows')], '') AS seen_on_windows,
    nullif(cells[list_position(header, 'seen_on_mac_os')], '') AS seen_on_mac_os,
    nullif(cells[list_position(header, 'user_uid')], '') AS user_uid,
    nullif(cells[list_position(header, 'record_date')], '') AS record_date,
    nullif(cells[list_position(header, 'year')], '') AS year,
    nullif(cells[list_position(header, 'month')], '') AS month
FROM csv_records
WHERE feed = 'users'
