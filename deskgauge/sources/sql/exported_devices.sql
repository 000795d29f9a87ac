-- The text fields of every device record in the CSV exports.
-- uses: csv_records
SELECT
    file_id,
    NULL::BIGINT AS msg_offset,
    arrived_at,
    nullif(cells[list_position(header, 'device_id')], '') AS device_id,
    nullif(cells[list_position(header, 'hostname')], '') AS hostname,
    nullif(cells[list_position(header, 'os')], '') AS os,
    nullif(cells[list_position(header, 'model')], '') AS model,
    nullif(cells[list_position(header, 'cpu_usage')], '') AS cpu_usage,
    nullif(cells[list_position(header, 'ram_usage')], '') AS ram_usage,
    nullif(cells[list_position(header, 'disk_usage')], '') AS disk_usage,
    nullif(cells[list_position(header, 'last_boot')], '') AS last_boot,
    nullif(cells[list_position(header, 'is_encrypted')], '') AS is_encrypted,
    nullif(cells[list_position(header, 'user_id')], '') AS user_id,
    nullif(cells[list_position(header, 'record_date')], '') AS record_date,
    nullif(cells[list_position(header, 'year')], '') AS year,
    nullif(cells[list_position(header, 'month')], '') AS month
FROM csv_records
WHERE feed = 'devices'
