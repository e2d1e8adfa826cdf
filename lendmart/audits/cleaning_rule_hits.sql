-- A rule has fired where the silver value differs from the value that its record held.
WITH clickstream AS (
    SELECT count(*) AS rows_checked, count(*) - count(COLUMNS('^fe_'))
    FROM (SELECT DISTINCT * FROM raw_clickstream SEMI JOIN silver_clickstream USING (record_id))
),
attributes AS (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (s.age IS DISTINCT FROM p.age) AS age,
        count(*) FILTER (s.ssn_valid = 0) AS ssn,
        count(*) FILTER (s.occupation != p.occupation) AS occupation
    FROM silver_attributes AS s JOIN (SELECT DISTINCT * FROM parsed_attributes) AS p USING (record_id)
),
financials AS (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (s.num_of_loan != p.num_of_loan) AS num_of_loan,
        count(*) FILTER (s.num_credit_card != p.num_credit_card) AS num_credit_card,
        count(*) FILTER (s.num_credit_inquiries != p.num_credit_inquiries) AS num_credit_inquiries,
        count(*) FILTER (p.num_bank_accounts IS NULL) AS num_bank_accounts,
        count(*) FILTER (s.credit_mix != p.credit_mix) AS credit_mix,
        count(*) FILTER (s.payment_behaviour != p.payment_behaviour) AS payment_behaviour,
        count(*) FILTER (s.payment_of_min_amount != p.payment_of_min_amount) AS payment_of_min_amount
    FROM silver_financials AS s JOIN (SELECT DISTINCT * FROM parsed_financials) AS p USING (record_id)
),
loans AS (
    SELECT count(*) AS rows_checked, count(*) - count(COLUMNS(['due_amt', 'paid_amt', 'overdue_amt', 'balance']))
    FROM (SELECT DISTINCT * FROM parsed_loans SEMI JOIN silver_loans USING (record_id))
)
SELECT source_name, column_name, rows_checked, hits
FROM (
    SELECT 'clickstream' AS source_name, * FROM clickstream
    UNION ALL BY NAME SELECT 'attributes' AS source_name, * FROM attributes
    UNION ALL BY NAME SELECT 'financials' AS source_name, * FROM financials
    UNION ALL BY NAME SELECT 'loans' AS source_name, * FROM loans
)
UNPIVOT (hits FOR column_name IN (COLUMNS(* EXCLUDE (source_name, rows_checked))))
