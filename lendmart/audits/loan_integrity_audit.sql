-- The loans with a fault in their history.
WITH loans AS (
    SELECT
        loan_id,
        count(DISTINCT (customer_id, loan_start_date, loan_amt)) AS label_rows,
        count(*) AS all_rows,
        [n FOR n IN list(installment_num) IF n BETWEEN 0 AND 600 AND n = floor(n)]::BIGINT[] AS valid
    FROM silver_loans
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
),
figures AS (
    SELECT
        loan_id,
        label_rows,
        all_rows - len(valid) AS invalid_rows,
        list_contains(valid, 0) AS has_application,
        len([n FOR n IN range(1, coalesce(list_max(valid), 0)) IF NOT list_contains(valid, n)]) AS missing_installments,
        list_unique([n FOR n IN valid IF len([m FOR m IN valid IF m = n]) > 1])::BIGINT AS repeated_installments
    FROM loans
)
FROM figures
WHERE label_rows > 1 OR invalid_rows > 0 OR NOT has_application OR missing_installments > 0 OR repeated_installments > 0
