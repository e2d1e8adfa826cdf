-- Every value is binned by the baseline's nine edges; bins that are empty on both sides add nothing.
WITH edges AS (
    SELECT feature_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT feature_name, list(value ORDER BY value) FILTER (value IS NOT NULL) AS sorted
        FROM feature_values
        WHERE year(loan_start_date) = 2023
        GROUP BY feature_name
    )
),
binned AS (
    SELECT
        feature_name,
        if(year(loan_start_date) = 2023, NULL, date_trunc('quarter', loan_start_date)::DATE) AS quarter_start,
        list(if(value IS NULL, 10, len([edge FOR edge IN edges IF edge < value]))) AS bins
    FROM feature_values JOIN edges USING (feature_name)
    WHERE year(loan_start_date) >= 2023
    GROUP BY ALL
),
shares AS (
    SELECT feature_name, quarter_start, len(bins) AS n, bin, greatest(len([b FOR b IN bins IF b = bin]) / n, 1e-4) AS share
    FROM (SELECT *, unnest(range(11)) AS bin FROM binned)
)
SELECT feature_name, q.quarter_start, q.n AS row_count, sum((q.share - b.share) * ln(q.share / b.share)) AS psi
FROM shares AS q JOIN shares AS b USING (feature_name, bin)
WHERE q.quarter_start IS NOT NULL AND b.quarter_start IS NULL
GROUP BY ALL
