-- The whole ledger against the ledger before the first delivery.
SELECT
    new.*,
    CASE WHEN old.record_id IS NULL THEN 'inserted' WHEN old.record_id = new.record_id THEN 'kept' ELSE 'updated' END
        AS change_kind
FROM silver_loans AS new
LEFT JOIN earlier_loans AS old ON (old.loan_id, old.snapshot_date) IS NOT DISTINCT FROM (new.loan_id, new.snapshot_date)
