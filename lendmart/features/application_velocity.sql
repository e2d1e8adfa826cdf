-- Every application against all loans that its customer had opened up to its day.
SELECT
    a.customer_id,
    application_date,
    (application_date - max(loan_start_date) FILTER (loan_start_date < application_date))::INTEGER
        AS days_since_last_application,
    count(*) FILTER (is_first AND application_date - loan_start_date < 7) AS loans_7d,
    sum(principal) FILTER (application_date - loan_start_date < 7) AS principal_7d,
    count(*) FILTER (is_first AND application_date - loan_start_date < 30) AS loans_30d,
    sum(principal) FILTER (application_date - loan_start_date < 30) AS principal_30d,
    count(*) FILTER (is_first AND application_date - loan_start_date < 365) AS loans_365d,
    sum(principal) FILTER (application_date - loan_start_date < 365) AS principal_365d
FROM application_spine AS a
JOIN (
    SELECT
        *,
        loan_id IS NULL
            OR row_number() OVER (PARTITION BY loan_id, customer_id ORDER BY loan_start_date, snapshot_date) = 1
            AS is_first,
        if(is_first AND isfinite(loan_amt), loan_amt, 0) AS principal
    FROM silver_loans
    WHERE installment_num = 0
) AS o
    ON o.customer_id = a.customer_id AND loan_start_date <= application_date
GROUP BY a.customer_id, application_date
