-- Every loan leaves observation in the month of its default, or else in that of its last row.
WITH loans AS (
    SELECT loan_id, customer_id, loan_start_date, loan_amt, max(snapshot_date) AS last_date
    FROM silver_loans
    WHERE loan_start_date IS NOT NULL AND snapshot_date <= DATE '2025-03-31'
    GROUP BY loan_id, customer_id, loan_start_date, loan_amt
),
exits AS (
    SELECT
        year(l.loan_start_date)::INTEGER AS start_year,
        greatest(date_diff('month', date_trunc('month', l.loan_start_date), coalesce(default_date, last_date)), 0) AS age,
        default_date IS NOT NULL AS defaulted
    FROM loans AS l
    LEFT JOIN (FROM first_default_date WHERE default_date <= DATE '2025-03-31') AS d
        ON (d.loan_id, d.customer_id, d.loan_start_date, d.loan_amt)
        IS NOT DISTINCT FROM (l.loan_id, l.customer_id, l.loan_start_date, l.loan_amt)
),
steps AS (
    SELECT
        start_year,
        months_on_book,
        count(*) FILTER (age >= months_on_book) AS loans_at_risk,
        count(*) FILTER (age = months_on_book AND defaulted) AS default_count,
        count(*) FILTER (age = months_on_book AND NOT defaulted) AS censored_count,
        default_count / loans_at_risk AS hazard
    FROM (SELECT DISTINCT start_year, age::INTEGER AS months_on_book FROM exits) JOIN exits USING (start_year)
    GROUP BY start_year, months_on_book
)
SELECT *, product(1 - hazard) OVER (PARTITION BY start_year ORDER BY months_on_book) AS survival FROM steps
