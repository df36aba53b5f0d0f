-- uses: clean_flights, clean_weather, readings
SELECT dep_airport, (SELECT min(dep_time_sched)::DATE FROM flights) AS start_date,
       (SELECT max(dep_time_sched)::DATE FROM flights) AS end_date,
       EXISTS (SELECT 1 FROM clean_weather named WHERE named.airport_iata = dep_airport) AS has_weather,
       count(DISTINCT date_trunc('hour', dep_time_sched)) AS n_hours_needed,
       n_hours_needed - count(DISTINCT weather_timestamp) AS n_hours_missing
FROM clean_flights
LEFT JOIN readings ON airport_iata = dep_airport AND weather_timestamp = date_trunc('hour', dep_time_sched)
WHERE dep_airport IS NOT NULL
GROUP BY dep_airport
