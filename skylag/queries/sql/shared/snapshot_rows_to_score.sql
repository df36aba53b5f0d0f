-- uses: timetable_flights, feed_hours
SELECT flight_iata, dep_airport, dep_time_sched, ingest_seq, arr_airport, arr_time_sched,
       EXISTS (SELECT 1 FROM feed_hours w
               WHERE w.feed = 'forecast' AND w.airport_iata = f.dep_airport AND w.fetched_at <= f.fetched_at
                 AND w.weather_timestamp = date_trunc('hour', f.dep_time_sched)) AS has_weather,
       fetched_at AS inference_timestamp
FROM (
    SELECT * FROM timetable_flights
    WHERE dep_time_sched BETWEEN fetched_at AND fetched_at + INTERVAL 72 HOUR AND arr_time_sched IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY airport_iata, fetched_at, dep_airport, dep_time_sched, arr_airport, arr_time_sched
        ORDER BY ingest_seq) = 1
) f
WHERE flight_iata IS NOT NULL AND dep_airport IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_iata, dep_airport, dep_time_sched ORDER BY fetched_at DESC, ingest_seq) = 1
