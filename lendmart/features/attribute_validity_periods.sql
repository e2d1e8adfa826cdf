-- Within a run of equal values, a row's place among all rows and among the equal ones differ by a constant.
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY customer_id, age, occupation, ssn_valid ORDER BY snapshot_date) AS island
    FROM attribute_features
    WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
)
SELECT
    customer_id,
    min(snapshot_date) AS valid_from,
    lead(min(snapshot_date)) OVER by_start AS valid_to,
    (row_number() OVER by_start)::INTEGER AS version_no,
    age,
    occupation,
    ssn_valid,
    count(*) AS snapshots
FROM islands
GROUP BY customer_id, age, occupation, ssn_valid, island
WINDOW by_start AS (PARTITION BY customer_id ORDER BY min(snapshot_date))
