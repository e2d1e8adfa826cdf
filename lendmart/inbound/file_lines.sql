-- The fields of every line that is not blank. Line 0 is the header.
WITH lines AS (
    SELECT file_id, unnest(texts) AS line, generate_subscripts(texts, 1)::INTEGER - 1 AS line_no
    FROM (
        SELECT
            file_id,
            list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: regexp_matches(l, '[^\x00-\x20\x7f]')) AS texts
        FROM inbound_files
    )
)
SELECT
    file_id,
    line_no,
    list_transform(
        regexp_extract_all(line || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
    ) AS fields
FROM lines
