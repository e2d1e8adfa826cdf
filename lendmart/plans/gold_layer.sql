-- The gold tables by month of application.
WITH gold AS (
    SELECT loan_start_date, default_flag AS label FROM label_store
    UNION ALL BY NAME SELECT loan_start_date, 1 AS feature FROM feature_store
    UNION ALL BY NAME SELECT loan_start_date, default_flag AS joined_label FROM ml_ready_dataset
)
SELECT
    date_trunc('month', loan_start_date)::DATE AS start_month,
    count(label) AS label_rows,
    count(*) FILTER (label = 1) AS label_defaults,
    count(feature) AS feature_rows,
    count(joined_label) AS ml_rows,
    count(*) FILTER (joined_label = 1) AS ml_defaults
FROM gold
GROUP BY start_month
