-- Every record of personal details, read but not repaired.
SELECT * REPLACE (read_date(snapshot_date) AS snapshot_date, read_int(replace(age, '_', '')) AS age)
FROM raw_attributes
