-- Users at risk among the rows that came in time.
-- uses: valid_users, valid_devices, valid_applications, valid_sentiments, risk_arrivals as gated
-- uses: lateness, timely_users as valid_users, timely_devices as valid_devices
-- uses: timely_applications as valid_applications, risky_users
SELECT * FROM risky_users
