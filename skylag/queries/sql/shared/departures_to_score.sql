-- uses: upcoming_with_forecast
SELECT * EXCLUDE (ingest_seq) FROM upcoming_with_forecast
WHERE flight_iata IS NOT NULL AND dep_airport IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight_iata, dep_airport, dep_time_sched ORDER BY ingest_seq) = 1
