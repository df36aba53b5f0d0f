-- uses: clean_flights
SELECT ingest_seq, dep_airport, dep_hour, (isodow(dep_time_sched) - 1)::INT AS day_of_week,
       @present(hourly.temperature_2m[dep_hour + 1]) AS temperature_2m,
       @present(hourly.precipitation[dep_hour + 1]) AS precipitation,
       @present(hourly.wind_speed_10m[dep_hour + 1]) AS wind_speed_10m,
       coalesce(dep_delay, 0) AS dep_delay, coalesce(arr_delay, 0) AS arr_delay
FROM (SELECT *, hour(dep_time_sched)::INT AS dep_hour FROM clean_flights)
JOIN (
    SELECT * FROM weather_responses
    WHERE feed = 'archive' AND start_date = end_date AND hourly.temperature_2m IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(trim(airport_iata)), start_date ORDER BY response_id) = 1
) ON lower(trim(airport_iata)) = dep_airport AND start_date = dep_time_sched::DATE
