-- The numbers in all fifteen tables, computed from the CSV exports.
-- uses: csv_records, exported_users as user_feed, exported_devices as device_feed
-- uses: exported_applications as application_feed, exported_sentiments as sentiment_feed
-- uses: valid_users, valid_devices, valid_applications, valid_sentiments, user_measures
-- uses: device_measures, application_measures, cross_feed_measures
SELECT * FROM user_measures
UNION ALL SELECT * FROM device_measures
UNION ALL SELECT * FROM application_measures
UNION ALL SELECT * FROM cross_feed_measures
