-- Every label by what became of its application.
SELECT
    CASE
        WHEN l.customer_id IS NULL OR loan_start_date IS NULL THEN 'no_key'
        WHEN in_feature_store IS NULL THEN 'no_application'
        WHEN NOT in_feature_store THEN 'no_features'
        ELSE 'in_dataset'
    END AS outcome,
    nullif(concat_ws(
        ',',
        if(clickstream_status != 'found', 'clickstream', NULL),
        if(attributes_status != 'found', 'attributes', NULL),
        if(financials_status != 'found', 'financials', NULL)
    ), '') AS missing_sources,
    count(*) AS label_rows,
    sum(default_flag)::BIGINT AS default_count,
    avg(default_flag) AS default_rate
FROM label_store AS l
LEFT JOIN application_coverage AS a ON a.customer_id = l.customer_id AND application_date = loan_start_date
GROUP BY outcome, missing_sources
