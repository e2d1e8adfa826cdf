-- The transitive closure of sharing an identity number.
WITH RECURSIVE shown AS (
    SELECT DISTINCT customer_id, ssn
    FROM silver_attributes
    WHERE customer_id IS NOT NULL AND ssn_valid = 1 AND ssn != '000-00-0000'
),
reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM shown
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN shown AS a ON a.customer_id = reach.other JOIN shown AS b ON b.ssn = a.ssn
),
members AS (
    SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL HAVING count(*) > 1
),
numbers AS (
    SELECT cluster_id, count(DISTINCT ssn) AS ssn_count FROM members JOIN shown USING (customer_id) GROUP BY ALL
),
outcomes AS (
    SELECT cluster_id, count(default_flag) AS label_rows, count(*) FILTER (default_flag = 1) AS default_count
    FROM members LEFT JOIN label_store USING (customer_id)
    GROUP BY ALL
)
FROM members JOIN numbers USING (cluster_id) JOIN outcomes USING (cluster_id)
