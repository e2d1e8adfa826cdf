-- The cube of default rates.
SELECT
    grouping(occupation, credit_mix, age_band)::INTEGER AS total_level,
    occupation,
    credit_mix,
    age_band,
    count(*) AS row_count,
    sum(default_flag)::BIGINT AS default_count,
    avg(default_flag) AS default_rate,
    count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, age // 10 * 10 AS age_band FROM ml_ready_dataset)
GROUP BY CUBE (occupation, credit_mix, age_band)
HAVING count(*) > 0
