-- uses: feed_records
-- Raw records of the fetched feed delivery, one per feed record.
SELECT * EXCLUDE (fetched_at) FROM feed_records
