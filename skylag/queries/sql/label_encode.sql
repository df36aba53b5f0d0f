-- uses: clean_flights
SELECT ingest_seq, dep_airport, arr_airport, airline,
       CASE WHEN dep_airport IS NOT NULL THEN dense_rank() OVER (ORDER BY dep_airport) - 1 END::INT AS dep_airport_code,
       CASE WHEN arr_airport IS NOT NULL THEN dense_rank() OVER (ORDER BY arr_airport) - 1 END::INT AS arr_airport_code,
       CASE WHEN airline IS NOT NULL THEN dense_rank() OVER (ORDER BY airline) - 1 END::INT AS airline_code
FROM clean_flights
