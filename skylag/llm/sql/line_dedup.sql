WITH split AS (
    SELECT row_number() OVER () AS document, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT document, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
), keyed AS MATERIALIZED (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT line_key, line_key <> '' AND count(DISTINCT document) >= 10 AS dropped FROM keyed GROUP BY line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM keyed JOIN judged USING (line_key)
GROUP BY document, doc_id
