-- Every credit report, read but not repaired.
SELECT
    customer_id,
    read_date(snapshot_date) AS snapshot_date,
    read_double(replace(annual_income, '_', '')) AS annual_income,
    read_double(monthly_inhand_salary) AS monthly_inhand_salary,
    read_int(num_bank_accounts) AS num_bank_accounts,
    read_int(num_credit_card) AS num_credit_card,
    read_double(interest_rate) AS interest_rate,
    read_int(replace(num_of_loan, '_', '')) AS num_of_loan,
    other_credit,
    read_double(delay_from_due_date) AS delay_from_due_date,
    read_int(replace(num_of_delayed_payment, '_', '')) AS num_of_delayed_payment,
    read_double(replace(changed_credit_limit, '_', '')) AS changed_credit_limit,
    read_double(num_credit_inquiries) AS num_credit_inquiries,
    credit_mix,
    read_double(outstanding_debt) AS outstanding_debt,
    read_double(credit_utilization_ratio) AS credit_utilization_ratio,
    payment_of_min_amount,
    read_double(total_emi_per_month) AS total_emi_per_month,
    read_double(replace(amount_invested_monthly, '_', '')) AS amount_invested_monthly,
    payment_behaviour,
    read_double(monthly_balance) AS monthly_balance,
    try_cast(
        try_cast(regexp_extract(credit_history_age, '(\d+) Years', 1) AS INTEGER)::BIGINT * 12
        + try_cast(regexp_extract(credit_history_age, '(\d+) Months', 1) AS INTEGER) AS INTEGER
    ) AS credit_history_age_months,
    record_id,
    load_date
FROM raw_financials
