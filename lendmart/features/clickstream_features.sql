-- The features of every activity snapshot.
SELECT * EXCLUDE (record_id, load_date) FROM silver_clickstream
