-- uses: departures_to_score, readings
SELECT flight_iata, dep_airport, dep_time_sched, arr_time_sched, has_weather, wind_gusts_10m_dep,
       count(airport_iata) AS n_readings
FROM departures_to_score LEFT JOIN readings
  ON airport_iata = dep_airport AND weather_timestamp::TIME = date_trunc('hour', dep_time_sched)::TIME
GROUP BY ALL
