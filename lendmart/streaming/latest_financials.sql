-- The newest credit report of every customer.
SELECT customer_id, snapshot_date, s.record_id, f.* EXCLUDE (customer_id, snapshot_date)
FROM financial_features AS f JOIN silver_financials AS s USING (customer_id, snapshot_date)
WHERE snapshot_date <= DATE '2025-03-31'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
