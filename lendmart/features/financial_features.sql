-- The features of every credit report, with its ratios.
SELECT
    * EXCLUDE (record_id, load_date),
    if(annual_income > 0, outstanding_debt / annual_income, 0) AS debt_to_income_ratio,
    if(annual_income > 0, total_emi_per_month * 12 / annual_income, 0) AS loan_to_income_ratio,
    if(annual_income > 0, amount_invested_monthly * 12 / annual_income, 0) AS investment_to_income_ratio,
    if(monthly_inhand_salary > 0, monthly_balance / monthly_inhand_salary, 0) AS balance_to_salary_ratio,
    if(monthly_inhand_salary > 0, total_emi_per_month / monthly_inhand_salary, 0) AS payment_stress_ratio
FROM silver_financials
