-- The applications that have a snapshot in all three sources, with its features.
SELECT
    customer_id,
    application_date AS loan_start_date,
    c.* EXCLUDE (customer_id, application_date, snapshot_date),
    a.* EXCLUDE (customer_id, application_date, snapshot_date),
    f.* EXCLUDE (customer_id, application_date, snapshot_date)
FROM asof_clickstream AS c
JOIN asof_attributes AS a USING (customer_id, application_date)
JOIN asof_financials AS f USING (customer_id, application_date)
