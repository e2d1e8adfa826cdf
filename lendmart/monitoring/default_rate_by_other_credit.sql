-- Every row of the dataset under each distinct entry of its list of other credit, or under null without one.
WITH listed AS (
    SELECT
        list_distinct([nullif(trim(part, ' '), '') FOR part IN regexp_split_to_array(lower(other_credit), '[,;]')])
            AS entries,
        default_flag
    FROM ml_ready_dataset
)
SELECT entry, count(*) AS row_count, sum(default_flag)::BIGINT AS default_count, avg(default_flag) AS default_rate
FROM (SELECT unnest(if(len(entries) > 0, entries, [NULL])) AS entry, default_flag FROM listed)
GROUP BY entry
