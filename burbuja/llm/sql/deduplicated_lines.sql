-- Every text without the runs of three lines that occurred earlier, in plain DuckDB SQL.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content != ''
),
runs AS (
    SELECT
        doc_id, number AS first_line, lead(number, 2) OVER along AS last_line,
        [content, lead(content, 1) OVER along, lead(content, 2) OVER along] AS contents
    FROM filled WINDOW along AS (PARTITION BY doc_id ORDER BY number)
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS is_cut
    FROM runs WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
)
SELECT
    doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_cut IS NULL), min(line[:0])) AS text,
    count(content) AS n_lines,
    count(content) FILTER (is_cut) AS n_removed_lines
FROM (SELECT doc_id FROM documents)
LEFT JOIN lines USING (doc_id)
LEFT JOIN filled USING (doc_id, number)
LEFT JOIN covered USING (doc_id, number)
GROUP BY doc_id
