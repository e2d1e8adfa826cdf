-- The newest version of each customer and day, with missing measures set to zero.
SELECT customer_id, day AS snapshot_date, coalesce(COLUMNS('^fe_'), 0), record_id, load_date
FROM (SELECT *, read_date(snapshot_date) AS day FROM raw_clickstream)
QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY record_id DESC) = 1
