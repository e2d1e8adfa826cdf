-- The records used before they arrived, against all records that had arrived.
WITH used AS (
    FROM used_snapshots JOIN source_records USING (source_name, customer_id, snapshot_date)
    QUALIFY row_number() OVER (PARTITION BY source_name, customer_id, application_date ORDER BY record_id DESC) = 1
)
SELECT
    u.source_name,
    u.customer_id,
    u.application_date,
    u.record_id AS used_record_id,
    u.snapshot_date AS used_snapshot_date,
    (u.load_date - u.application_date)::INTEGER AS days_late,
    k.record_id AS known_record_id,
    k.snapshot_date AS known_snapshot_date
FROM used AS u
LEFT JOIN source_records AS k
    ON k.source_name = u.source_name AND k.customer_id = u.customer_id
    AND k.load_date <= u.application_date AND k.snapshot_date <= u.application_date
WHERE u.load_date > u.application_date
QUALIFY row_number() OVER (
    PARTITION BY u.source_name, u.customer_id, u.application_date ORDER BY k.snapshot_date DESC, k.record_id DESC
) = 1
