-- Every application with the snapshots that are still fresh.
SELECT
    s.customer_id,
    s.application_date,
    c.snapshot_date AS clickstream_date,
    a.snapshot_date AS attributes_date,
    f.snapshot_date AS financials_date,
    c.* EXCLUDE (customer_id, application_date, snapshot_date),
    a.* EXCLUDE (customer_id, application_date, snapshot_date),
    f.* EXCLUDE (customer_id, application_date, snapshot_date)
FROM application_spine AS s
LEFT JOIN (FROM asof_clickstream WHERE application_date - snapshot_date <= 90) AS c USING (customer_id, application_date)
LEFT JOIN (FROM asof_attributes WHERE application_date - snapshot_date <= 730) AS a USING (customer_id, application_date)
LEFT JOIN (FROM asof_financials WHERE application_date - snapshot_date <= 365) AS f USING (customer_id, application_date)
