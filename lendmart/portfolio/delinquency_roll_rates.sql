-- Every staged row against the one before it.
WITH pairs AS (
    SELECT
        date_trunc('month', cur.snapshot_date)::DATE AS move_month,
        prev.stage AS from_state,
        cur.stage AS to_state,
        prev.balance
    FROM arrears_stages AS cur
    ASOF JOIN arrears_stages AS prev ON prev.loan_id = cur.loan_id AND cur.snapshot_date > prev.snapshot_date
)
SELECT
    move_month,
    from_state,
    to_state,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY move_month, from_state) AS move_share,
    sum(balance) AS balance_moved
FROM pairs
GROUP BY move_month, from_state, to_state
