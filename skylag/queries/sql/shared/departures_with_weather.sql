-- uses: physical_flights, join_departure_weather
SELECT *, @clipped(dep_delay) AS delay FROM join_departure_weather SEMI JOIN physical_flights USING (ingest_seq)
WHERE dep_airport IS NOT NULL AND dep_time_sched IS NOT NULL
