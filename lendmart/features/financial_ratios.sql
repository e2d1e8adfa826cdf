-- The affordability ratios of every credit report.
SELECT customer_id, snapshot_date, COLUMNS('(income|salary|stress)_ratio$') FROM financial_features
