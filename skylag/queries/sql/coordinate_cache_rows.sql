SELECT * FROM (
    SELECT lower(trim(code)) AS airport_iata, @json_number(member -> 'lat') AS lat,
           @json_number(member -> 'lon') AS lon, file_id
    FROM (
        SELECT file_id, unnest(json_keys(document)) AS code, unnest(json_extract(document, '$.*')) AS member
        FROM (SELECT file_id, CASE WHEN json_valid(body) THEN body END AS document
              FROM coordinate_files WHERE kind = 'cache')
    )
)
WHERE lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY airport_iata ORDER BY file_id, lat, lon) = 1
