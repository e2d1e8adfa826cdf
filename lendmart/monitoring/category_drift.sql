-- The shares of the categories of each quarter against those of 2023, which has no quarter.
WITH cells AS (
    SELECT
        if(year(loan_start_date) = 2023, NULL, date_trunc('quarter', loan_start_date)::DATE) AS quarter_start,
        unnest(['occupation', 'credit_mix', 'payment_of_min_amount', 'payment_behaviour']) AS feature_name,
        unnest([occupation, credit_mix, payment_of_min_amount, payment_behaviour]) AS value
    FROM feature_store
    WHERE year(loan_start_date) >= 2023
),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY feature_name, quarter_start) AS share
    FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
)
SELECT
    q.feature_name,
    q.quarter_start,
    sum(q.n)::BIGINT AS row_count,
    1 - sum(least(q.share, ifnull(b.share, 0))) AS shifted_share,
    sum(if(b.share IS NULL, q.share, 0)) AS unseen_share
FROM shares AS q
LEFT JOIN (FROM shares WHERE quarter_start IS NULL) AS b
    ON b.feature_name = q.feature_name AND b.value IS NOT DISTINCT FROM q.value
WHERE q.quarter_start IS NOT NULL
GROUP BY q.feature_name, q.quarter_start
