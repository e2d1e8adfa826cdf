-- Deciles from the rank of each finite value, with the labels that fall in them.
WITH ranked AS (
    SELECT
        feature_name,
        value,
        default_flag,
        rank() OVER (PARTITION BY feature_name ORDER BY value NULLS LAST) - 1 AS below,
        count(value) OVER (PARTITION BY feature_name) AS n
    FROM feature_values JOIN label_store USING (customer_id, loan_start_date)
)
SELECT
    feature_name,
    if(value IS NULL, 0, 1 + 10 * below // n)::INTEGER AS decile,
    count(*) AS row_count,
    sum(default_flag)::BIGINT AS default_count,
    avg(default_flag) AS default_rate,
    min(value) AS min_value,
    max(value) AS max_value
FROM ranked
GROUP BY feature_name, decile
