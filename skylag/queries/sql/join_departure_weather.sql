-- uses: clean_flights, readings
SELECT ingest_seq, dep_airport, dep_time_sched, dep_delay, weather_timestamp IS NOT NULL AS has_weather,
       temperature_2m AS temperature_2m_dep, precipitation AS precipitation_dep, wind_speed_10m AS wind_speed_10m_dep,
       wind_gusts_10m AS wind_gusts_10m_dep, pressure_msl AS pressure_msl_dep,
       relative_humidity_2m AS relative_humidity_2m_dep, cloudcover AS cloudcover_dep,
       wind_direction_10m AS wind_direction_10m_dep, weather_code AS weather_code_dep
FROM clean_flights
LEFT JOIN readings ON airport_iata = dep_airport AND weather_timestamp = date_trunc('hour', dep_time_sched)
