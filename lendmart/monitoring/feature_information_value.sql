-- Each decile's shares of the sound and of the defaulted rows, after adding half a row of each kind.
WITH shares AS (
    SELECT
        *,
        (row_count - default_count + 0.5::DOUBLE) / sum(row_count - default_count + 0.5::DOUBLE) OVER feature AS sound,
        (default_count + 0.5::DOUBLE) / sum(default_count + 0.5::DOUBLE) OVER feature AS defaulted
    FROM feature_deciles
    WINDOW feature AS (PARTITION BY feature_name)
)
SELECT
    * EXCLUDE (sound, defaulted),
    ln(sound / defaulted) AS weight_of_evidence,
    sum((sound - defaulted) * ln(sound / defaulted)) OVER (PARTITION BY feature_name) AS information_value
FROM shares
