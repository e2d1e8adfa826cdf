-- Every two cells of every labelled row. Row 0 holds nulls, so that each pair is listed.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, customer_id, loan_start_date, default_flag FROM ml_ready_dataset
),
cells AS MATERIALIZED (
    SELECT row_no, feature_name AS name, value FROM numbered JOIN feature_values USING (customer_id, loan_start_date)
    UNION ALL SELECT row_no, 'default_flag', default_flag FROM numbered
    UNION ALL SELECT 0, feature_name, NULL FROM feature_values WHERE customer_id IS NULL
    UNION ALL SELECT 0, 'default_flag', NULL
),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.name < b.name
)
SELECT column_a, column_b, count(x) AS pair_rows, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY column_a, column_b
