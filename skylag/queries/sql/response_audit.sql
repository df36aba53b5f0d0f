-- uses: response_objects
SELECT response_id, lower(trim(airport_iata)) AS airport_iata, direction, date_from, date_to,
       CASE WHEN n > 0 THEN 'records'
            WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'empty'
            WHEN NOT json_valid(body) THEN 'unreadable'
            WHEN json_type(body) = 'ARRAY' THEN 'empty'
            WHEN list_contains(json_keys(body), 'error') THEN 'error'
            ELSE 'unreadable' END AS outcome,
       coalesce(n, 0) AS n_records,
       count(n) OVER (PARTITION BY lower(trim(airport_iata)), direction, date_from, date_to) = 0 AS needs_refetch
FROM history_responses
LEFT JOIN (SELECT response_id, count(*) AS n FROM response_objects GROUP BY ALL) USING (response_id)
