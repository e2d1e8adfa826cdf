-- The newest snapshot of each source for every customer.
WITH c AS (
    FROM clickstream_features WHERE customer_id IS NOT NULL AND snapshot_date <= DATE '2025-03-31'
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
),
a AS (
    FROM attribute_features WHERE customer_id IS NOT NULL AND snapshot_date <= DATE '2025-03-31'
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
),
f AS (
    FROM financial_features WHERE customer_id IS NOT NULL AND snapshot_date <= DATE '2025-03-31'
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
)
SELECT
    customer_id,
    c.snapshot_date AS clickstream_date,
    a.snapshot_date AS attributes_date,
    f.snapshot_date AS financials_date,
    c.* EXCLUDE (customer_id, snapshot_date),
    a.* EXCLUDE (customer_id, snapshot_date),
    f.* EXCLUDE (customer_id, snapshot_date)
FROM c FULL JOIN a USING (customer_id) FULL JOIN f USING (customer_id)
