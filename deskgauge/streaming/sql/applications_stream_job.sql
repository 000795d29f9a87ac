-- What the application stream job stores: the batch result over all its messages.
-- uses: decoded_applications as application_feed, application_measures
SELECT * FROM application_measures
