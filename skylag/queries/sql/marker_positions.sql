-- uses: departure_board
SELECT flight_iata, dep_airport, dep_time_sched,
       latitude_deg + (250 + s % 750) * sin(radians(s % 360)) / 111320 AS map_lat,
       longitude_deg + (250 + s % 750) * cos(radians(s % 360)) / (111320 * greatest(cos(radians(latitude_deg)), 0.3))
           AS map_lon,
       'Flight: ' || flight_iata || '<br>Airline: ' || coalesce(airline, 'n/a')
           || '<br>Route: ' || dep_airport || ' → ' || coalesce(arr_airport, 'n/a') AS hover_text
FROM (SELECT *, ('0x' || left(md5(flight_iata), 8))::BIGINT AS s FROM departure_board)
JOIN (
    SELECT * FROM airports QUALIFY row_number() OVER (PARTITION BY upper(trim(iata_code)) ORDER BY airport_id) = 1
) ON upper(trim(iata_code)) = dep_airport
WHERE @present(latitude_deg) IS NOT NULL AND @present(longitude_deg) IS NOT NULL
