-- What the user stream job stores: the batch result over all its messages.
-- uses: decoded_users as user_feed, user_measures
SELECT * FROM user_measures
