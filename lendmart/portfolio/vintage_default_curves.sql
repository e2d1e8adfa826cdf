-- Every label at every age of its cohort.
WITH aged AS (
    SELECT
        date_trunc('month', s.loan_start_date)::DATE AS cohort_month,
        s.loan_amt,
        date_diff('month', s.loan_start_date, d.default_date) AS default_age,
        unnest(range(25))::INTEGER AS months_on_book
    FROM loan_summary AS s
    LEFT JOIN first_default_date AS d
        ON (d.loan_id, d.customer_id, d.loan_start_date, d.loan_amt)
        IS NOT DISTINCT FROM (s.loan_id, s.customer_id, s.loan_start_date, s.loan_amt)
)
SELECT
    cohort_month,
    months_on_book,
    count(*) AS label_rows,
    count(*) FILTER (default_age <= months_on_book) AS default_count,
    default_count / label_rows AS default_rate,
    coalesce(sum(loan_amt) FILTER (default_age <= months_on_book), 0) AS defaulted_amount
FROM aged
WHERE cohort_month + to_months(months_on_book) <= DATE '2025-03-01'
GROUP BY cohort_month, months_on_book
