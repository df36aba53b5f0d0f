-- uses: clean_flights, readings
SELECT ingest_seq, dep_airport, dep_time_sched, arr_airport, arr_time_sched,
       d.temperature_2m AS temperature_2m_dep, d.precipitation AS precipitation_dep,
       d.wind_speed_10m AS wind_speed_10m_dep, d.wind_gusts_10m AS wind_gusts_10m_dep,
       d.pressure_msl AS pressure_msl_dep, d.relative_humidity_2m AS relative_humidity_2m_dep,
       d.cloudcover AS cloudcover_dep, d.wind_direction_10m AS wind_direction_10m_dep,
       d.weather_code AS weather_code_dep,
       a.temperature_2m AS temperature_2m_arr, a.precipitation AS precipitation_arr,
       a.wind_speed_10m AS wind_speed_10m_arr, a.wind_gusts_10m AS wind_gusts_10m_arr,
       a.pressure_msl AS pressure_msl_arr, a.relative_humidity_2m AS relative_humidity_2m_arr,
       a.cloudcover AS cloudcover_arr, a.wind_direction_10m AS wind_direction_10m_arr,
       a.weather_code AS weather_code_arr
FROM clean_flights
LEFT JOIN readings d ON d.airport_iata = dep_airport AND d.weather_timestamp = date_trunc('hour', dep_time_sched)
LEFT JOIN readings a ON a.airport_iata = arr_airport AND a.weather_timestamp = date_trunc('hour', arr_time_sched)
