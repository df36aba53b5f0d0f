-- uses: clean_flights, coordinate_cache_rows
SELECT airport_iata, lat, lon, found_in FROM (
    SELECT *, 'cache' AS found_in FROM coordinate_cache_rows
    UNION ALL
    SELECT lower(trim(airport_iata)), @json_number(hit -> 'latitudeAirport'), @json_number(hit -> 'longitudeAirport'),
           file_id, 'lookup'
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body -> '$[0]' END AS hit
          FROM coordinate_files WHERE kind = 'lookup')
)
WHERE lat IS NOT NULL AND lon IS NOT NULL AND airport_iata IN (SELECT dep_airport FROM clean_flights)
QUALIFY row_number() OVER (PARTITION BY airport_iata ORDER BY found_in = 'lookup', file_id) = 1
