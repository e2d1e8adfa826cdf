-- The credit report in force at each application against the one before it.
WITH figures AS (
    SELECT customer_id, snapshot_date, [
        if(isfinite(figure), figure, NULL)
        FOR figure IN [annual_income, outstanding_debt, num_of_delayed_payment, num_credit_inquiries]
    ] AS finite
    FROM silver_financials
)
SELECT
    a.customer_id,
    application_date,
    latest.snapshot_date,
    earlier.snapshot_date AS previous_date,
    latest.finite[1] - earlier.finite[1] AS annual_income_change,
    latest.finite[2] - earlier.finite[2] AS outstanding_debt_change,
    latest.finite[3] - earlier.finite[3] AS num_of_delayed_payment_change,
    latest.finite[4] - earlier.finite[4] AS num_credit_inquiries_change
FROM application_spine AS a
ASOF JOIN figures AS latest ON latest.customer_id = a.customer_id AND application_date >= latest.snapshot_date
ASOF LEFT JOIN figures AS earlier
    ON earlier.customer_id = a.customer_id AND latest.snapshot_date > earlier.snapshot_date
