-- One alert for each device or application message that raises at least two flags.
-- uses: valid_devices, valid_applications
SELECT * EXCLUDE (flags), list_count(flags)::INT AS score_risk,
       list_aggregate(flags, 'string_agg', ',') AS reasons
FROM (
    SELECT 'device' AS kind, msg_offset, device_id AS subject_id, user_id, record_date AS date, [
        if((arrived_at AT TIME ZONE 'UTC')::DATE - last_boot::DATE > 90, 'boot', NULL),
        if(cpu_usage > 85, 'cpu', NULL),
        if(ram_usage > 85, 'ram', NULL),
        if(NOT is_encrypted, 'unencrypted', NULL)
    ] AS flags
    FROM valid_devices
    UNION
    SELECT 'application', msg_offset, id, user_id, record_date, [
        if(cpu_consumption > 80, 'cpu', NULL),
        if(crash_rate > 0.3, 'crash', NULL),
        if(ram_consumption > 80, 'ram', NULL)
    ]
    FROM valid_applications
)
WHERE list_count(flags) >= 2
