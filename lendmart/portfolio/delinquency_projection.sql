-- Twelve steps of the chain of observed moves.
WITH RECURSIVE states AS (SELECT unnest(['current', 'early', 'late', 'severe', 'closed']) AS origin),
moves AS (
    SELECT origin, lead(origin) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS target
    FROM (SELECT *, if(balance <= 0, 'closed', stage) AS origin FROM arrears_stages)
    WHERE snapshot_date <= DATE '2025-03-31'
    QUALIFY origin != 'closed'
),
seen AS (
    SELECT origin, target, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS chance
    FROM moves
    WHERE target IS NOT NULL
    GROUP BY origin, target
),
chances AS (
    FROM seen
    UNION ALL
    SELECT origin, origin, if(origin IN (SELECT origin FROM seen), 0, 1) FROM states
),
book(step_no, loan_state, expected_loans) AS (
    SELECT 0, origin, (SELECT count(*) FROM moves WHERE moves.origin = states.origin AND target IS NULL)::DOUBLE
    FROM states
    UNION ALL
    SELECT step_no + 1, target, sum(expected_loans * chance)
    FROM book JOIN chances ON origin = loan_state
    WHERE step_no < 12
    GROUP BY ALL
)
FROM book
