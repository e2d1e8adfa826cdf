-- Every application against all earlier activity of its customer.
SELECT
    a.customer_id,
    application_date,
    count(snapshot_date) AS snapshots_all,
    count(*) FILTER (application_date - snapshot_date < 90) AS snapshots_90d,
    count(*) FILTER (application_date - snapshot_date < 30) AS snapshots_30d,
    avg(COLUMNS('^(fe_.*)')) FILTER (application_date - snapshot_date < 90) AS "\1_mean"
FROM application_spine AS a
LEFT JOIN silver_clickstream AS s ON s.customer_id = a.customer_id AND snapshot_date <= application_date
WHERE a.customer_id IS NOT NULL AND application_date IS NOT NULL
GROUP BY a.customer_id, application_date
