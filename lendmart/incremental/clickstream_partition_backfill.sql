-- Every silver row against the raw rows of its key.
WITH history AS (
    SELECT
        max(record_id) AS record_id,
        max(record_id) FILTER (load_date < DATE '2024-07-01') AS old_record_id,
        max(load_date) >= DATE '2024-07-01' AS delivered
    FROM source_records
    WHERE source_name = 'clickstream'
    GROUP BY customer_id, snapshot_date
)
SELECT
    date_trunc('month', snapshot_date)::DATE AS snapshot_month,
    bool_or(delivered) AS touched,
    count(old_record_id) AS rows_before,
    count(*) AS rows_after,
    count(*) FILTER (old_record_id != record_id) AS rows_replaced,
    sum(list_sum([*COLUMNS('^fe_')]))::BIGINT AS fe_total
FROM silver_clickstream JOIN history USING (record_id)
GROUP BY snapshot_month
