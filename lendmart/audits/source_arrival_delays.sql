-- How long the distinct dated records of each source and month took to arrive.
SELECT
    source_name,
    date_trunc('month', snapshot_date)::DATE AS snapshot_month,
    count(*) AS records,
    avg((load_date - snapshot_date <= 2)::INTEGER) AS share_within_2_days,
    avg((load_date - snapshot_date <= 7)::INTEGER) AS share_within_7_days,
    avg((load_date - snapshot_date <= 30)::INTEGER) AS share_within_30_days,
    avg((load_date - snapshot_date <= 90)::INTEGER) AS share_within_90_days,
    max(load_date - snapshot_date)::INTEGER AS max_days
FROM (SELECT DISTINCT * FROM source_records WHERE snapshot_date IS NOT NULL)
GROUP BY source_name, snapshot_month
