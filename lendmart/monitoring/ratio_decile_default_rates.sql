-- The deciles of the affordability ratios.
SELECT feature_name AS ratio_name, * EXCLUDE (feature_name)
FROM feature_deciles
WHERE regexp_matches(feature_name, '(income|salary|stress)_ratio$')
