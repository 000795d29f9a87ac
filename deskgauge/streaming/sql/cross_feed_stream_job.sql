-- What the joint stream job stores. The satisfaction tables hold closed days only.
-- uses: decoded_users as user_feed, decoded_devices as device_feed
-- uses: decoded_applications as application_feed, decoded_sentiments as sentiment_feed
-- uses: valid_users, valid_devices, valid_applications, valid_sentiments, all_arrivals as gated
-- uses: lateness, timely_users as valid_users, timely_devices as valid_devices
-- uses: timely_applications as valid_applications, timely_sentiments as valid_sentiments
-- uses: cross_feed_measures
SELECT *
FROM cross_feed_measures
WHERE table_name NOT LIKE 'sentiment_by%' OR date IN (SELECT record_date FROM lateness WHERE closed)
