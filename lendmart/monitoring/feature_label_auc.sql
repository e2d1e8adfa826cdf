-- The AUC from the rank sum of the defaults, ties taking their mean rank.
WITH ranked AS (
    SELECT
        feature_name,
        default_flag,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank,
        sum(default_flag) OVER by_value / sum(default_flag) OVER whole
        - sum(1 - default_flag) OVER by_value / sum(1 - default_flag) OVER whole AS gap
    FROM feature_values JOIN label_store USING (customer_id, loan_start_date)
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY feature_name), by_value AS (PARTITION BY feature_name ORDER BY value)
)
SELECT
    feature_name,
    count(*) FILTER (default_flag = 1) AS default_count,
    count(*) FILTER (default_flag = 0) AS sound_count,
    (sum(mean_rank * default_flag) - default_count * (default_count + 1) / 2)
    / nullif(default_count * sound_count, 0) AS auc,
    if(default_count * sound_count > 0, max(abs(gap)), NULL) AS ks
FROM (SELECT DISTINCT feature_name FROM feature_values) LEFT JOIN ranked USING (feature_name)
GROUP BY feature_name
