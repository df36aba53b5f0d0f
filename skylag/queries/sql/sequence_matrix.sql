-- uses: delay_momentum, readings
SELECT ingest_seq, dep_airport, dep_time_sched,
       temperature_2m, precipitation, wind_speed_10m, wind_gusts_10m, cloudcover,
       sin(radians(wind_direction_10m)) AS wind_dir_sin, cos(radians(wind_direction_10m)) AS wind_dir_cos,
       sin(@hour_angle(dep_time_sched)) AS hour_sin, cos(@hour_angle(dep_time_sched)) AS hour_cos,
       prev_10_avg_delay, @log_delay(dep_delay) AS label
FROM delay_momentum
JOIN readings ON airport_iata = dep_airport AND weather_timestamp = date_trunc('hour', dep_time_sched)
WHERE temperature_2m IS NOT NULL
