-- The features of every snapshot of personal details.
SELECT customer_id, snapshot_date, age, occupation, ssn_valid FROM silver_attributes
