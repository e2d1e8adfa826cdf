-- The features of every customer on every month start.
WITH points AS (
    SELECT customer_id, unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS as_of_date
    FROM (SELECT DISTINCT customer_id FROM attribute_features)
)
SELECT
    p.*,
    c.* EXCLUDE (customer_id, snapshot_date),
    a.* EXCLUDE (customer_id, snapshot_date),
    f.* EXCLUDE (customer_id, snapshot_date)
FROM points AS p
ASOF JOIN clickstream_features AS c ON c.customer_id = p.customer_id AND p.as_of_date >= c.snapshot_date
ASOF JOIN attribute_features AS a ON a.customer_id = p.customer_id AND p.as_of_date >= a.snapshot_date
ASOF JOIN financial_features AS f ON f.customer_id = p.customer_id AND p.as_of_date >= f.snapshot_date
