-- The personal details in force at each application.
SELECT a.customer_id, a.application_date, s.* EXCLUDE (customer_id)
FROM application_spine AS a
ASOF JOIN attribute_features AS s ON s.customer_id = a.customer_id AND a.application_date >= s.snapshot_date
