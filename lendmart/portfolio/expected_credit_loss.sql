-- The latest row of every open loan, against the hazards of all years together and the losses of finished defaults.
WITH pooled AS (
    SELECT
        months_on_book,
        sum(default_count) / sum(sum(default_count + censored_count)) OVER (ORDER BY months_on_book DESC) AS hazard
    FROM default_survival_curves
    GROUP BY months_on_book
),
open_loans AS (
    SELECT
        *,
        CASE
            WHEN loan_id IN (SELECT loan_id FROM loss_given_default WHERE finished) THEN 'lost'
            WHEN loan_id IN (SELECT loan_id FROM first_default_date WHERE default_date <= DATE '2025-03-31')
                THEN 'defaulted'
            ELSE 'performing'
        END AS loan_status
    FROM silver_loans
    WHERE loan_id IS NOT NULL AND snapshot_date <= DATE '2025-03-31'
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY loan_id) AND balance > 0
),
factors AS (
    SELECT
        loan_id,
        customer_id,
        loan_status,
        balance,
        if(loan_status = 'performing', 1 - coalesce(product(1 - hazard), 1), 1) AS default_probability,
        if(loan_status = 'lost', 1, (SELECT sum(loss_amt) / sum(exposure) FROM loss_given_default WHERE finished))
            AS loss_rate
    FROM open_loans
    LEFT JOIN pooled ON coalesce(months_on_book > installment_num, true) AND coalesce(months_on_book <= tenure, true)
    GROUP BY loan_id, customer_id, loan_status, balance
)
SELECT *, balance * default_probability * loss_rate AS expected_loss FROM factors
