-- uses: departures_to_score, backfilled_departures, backfilled_readings
SELECT flight_iata, upper(dep_airport) AS dep_airport, dep_time_sched,
       row_number() OVER (PARTITION BY dep_airport ORDER BY dep_time_sched, flight_iata) AS board_rank,
       airline, upper(arr_airport) AS arr_airport, has_weather, wind_gusts_10m_dep, loaded.*, 1 AS model_version
FROM departures_to_score, (
    SELECT count(*) AS n_flights, (SELECT count(*) FROM backfilled_readings) AS n_readings,
           count(airport_iata) AS n_with_weather, avg(ln(1 + @clipped(dep_delay))) AS mean_label
    FROM backfilled_departures LEFT JOIN backfilled_readings
      ON airport_iata = dep_airport AND weather_timestamp = date_trunc('hour', dep_time_sched)
) loaded
