-- The newest credit report of each customer and day, repaired.
SELECT * REPLACE (
    coalesce(num_bank_accounts, 0) AS num_bank_accounts,
    if(num_credit_card > 20, 5, num_credit_card) AS num_credit_card,
    if(num_of_loan > 15, 15, num_of_loan) AS num_of_loan,
    if(num_credit_inquiries > 20, 20, num_credit_inquiries) AS num_credit_inquiries,
    if(credit_mix = '_', 'Unknown', credit_mix) AS credit_mix,
    if(payment_of_min_amount = 'NM', 'Unknown', payment_of_min_amount) AS payment_of_min_amount,
    if(
        regexp_full_match(payment_behaviour, '[!@#$%^&*\d]+(\r\n|[\r\n\x{85}\x{2028}\x{2029}])?'),
        'Unknown',
        payment_behaviour
    ) AS payment_behaviour
)
FROM parsed_financials
QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY record_id DESC) = 1
