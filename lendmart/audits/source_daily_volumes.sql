-- The rows of each source on every day from its first load to the last of all, against the median of the 28 days before.
WITH calendar AS (
    SELECT source_name, unnest(generate_series(min(load_date), max(last_load), INTERVAL 1 DAY))::DATE AS load_date
    FROM (SELECT *, max(load_date) OVER () AS last_load FROM source_records)
    GROUP BY source_name
),
daily AS (
    SELECT source_name, load_date, count(record_id) AS row_count
    FROM calendar LEFT JOIN source_records USING (source_name, load_date)
    GROUP BY source_name, load_date
)
SELECT
    *,
    median(nullif(row_count, 0))
        OVER (PARTITION BY source_name ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
        AS usual_rows,
    CASE
        WHEN row_count = 0 THEN 'silent'
        WHEN row_count * 4 < usual_rows THEN 'low'
        WHEN row_count > usual_rows * 4 THEN 'high'
        ELSE 'normal'
    END AS status
FROM daily
