-- The ages of the snapshots used.
SELECT
    source_name,
    date_trunc('month', application_date)::DATE AS application_month,
    count(*) AS applications,
    count(*) FILTER (days = 0) AS same_day,
    count(*) FILTER (days > 90) AS over_90_days,
    avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_days,
    max(days) AS max_days
FROM (SELECT *, (application_date - snapshot_date)::INTEGER AS days FROM used_snapshots)
GROUP BY source_name, application_month
