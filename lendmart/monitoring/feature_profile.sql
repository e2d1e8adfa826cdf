-- Counts for every feature, and the range and spread of the numeric ones.
WITH texts AS (
    FROM (FROM feature_store UNION ALL BY NAME SELECT NULL AS customer_id)
    UNPIVOT INCLUDE NULLS (
        value FOR feature_name IN (occupation, other_credit, credit_mix, payment_of_min_amount, payment_behaviour)
    )
)
SELECT
    feature_name,
    count(customer_id) - count(value) AS missing_count,
    count(value) AS filled_count,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value
FROM feature_values
GROUP BY feature_name
UNION ALL
SELECT feature_name, count(customer_id) - count(value), count(value), count(DISTINCT value), NULL, NULL, NULL, NULL
FROM texts
GROUP BY feature_name
