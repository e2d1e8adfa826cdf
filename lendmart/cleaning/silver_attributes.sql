-- The newest personal details of each customer and day, repaired.
SELECT
    customer_id,
    snapshot_date,
    name,
    if(age BETWEEN 18 AND 100, age, 35) AS age,
    ssn,
    if(occupation = '_______', 'Unknown', occupation) AS occupation,
    if(regexp_full_match(ssn, '\d{3}-\d{2}-\d{4}(\r\n|[\r\n\x{85}\x{2028}\x{2029}])?'), 1, 0) AS ssn_valid,
    record_id,
    load_date
FROM parsed_attributes
QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY record_id DESC) = 1
