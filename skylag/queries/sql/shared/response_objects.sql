SELECT * EXCLUDE (element), json_transform(element, '{
    "status": "VARCHAR", "flight": {"iataNumber": "VARCHAR"}, "airline": {"name": "VARCHAR", "iataCode": "VARCHAR"},
    "departure": {"iataCode": "VARCHAR", "scheduledTime": "VARCHAR", "actualTime": "VARCHAR", "delay": "VARCHAR"},
    "arrival": {"iataCode": "VARCHAR", "scheduledTime": "VARCHAR", "actualTime": "VARCHAR", "delay": "VARCHAR"}
}') AS sent
FROM (
    SELECT response_id, airport_iata, direction, date_from,
           unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS position
    FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements FROM history_responses)
)
WHERE json_type(element) = 'OBJECT'
