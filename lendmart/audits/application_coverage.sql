-- Every application against all dated records of its customer.
WITH standing AS (
    SELECT
        a.customer_id,
        application_date,
        a.source_name,
        CASE
            WHEN a.customer_id IS NULL OR application_date IS NULL THEN 'no_key'
            WHEN bool_or(snapshot_date <= application_date) THEN 'found'
            WHEN bool_or(snapshot_date > application_date) THEN 'later_only'
            ELSE 'none'
        END AS status
    FROM (SELECT *, unnest(['clickstream', 'attributes', 'financials']) AS source_name FROM application_spine) AS a
    LEFT JOIN source_records USING (source_name, customer_id)
    GROUP BY a.customer_id, application_date, a.source_name
)
SELECT
    customer_id,
    application_date,
    max(status) FILTER (source_name = 'clickstream') AS clickstream_status,
    max(status) FILTER (source_name = 'attributes') AS attributes_status,
    max(status) FILTER (source_name = 'financials') AS financials_status,
    bool_and(status = 'found') AS in_feature_store
FROM standing
GROUP BY customer_id, application_date
