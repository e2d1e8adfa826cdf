-- Every numeric cell of the feature store, null unless finite. A row without a key stands for each feature itself.
SELECT customer_id, loan_start_date, feature_name, if(isfinite(cell), cell, NULL) AS value
FROM (
    SELECT
        customer_id,
        loan_start_date,
        COLUMNS(* EXCLUDE (
            customer_id, loan_start_date, occupation, other_credit, credit_mix, payment_of_min_amount, payment_behaviour
        ))::DOUBLE
    FROM (FROM feature_store UNION ALL BY NAME SELECT NULL AS customer_id)
)
UNPIVOT INCLUDE NULLS (cell FOR feature_name IN (COLUMNS(* EXCLUDE (customer_id, loan_start_date))))
