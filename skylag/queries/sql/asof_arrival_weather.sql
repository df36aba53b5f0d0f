-- uses: clean_flights, readings
SELECT ingest_seq, arr_time_sched, weather_timestamp AS arr_weather_timestamp,
       temperature_2m AS arr_temperature_2m, precipitation AS arr_precipitation, wind_speed_10m AS arr_wind_speed_10m,
       wind_gusts_10m AS arr_wind_gusts_10m, pressure_msl AS arr_pressure_msl,
       relative_humidity_2m AS arr_relative_humidity_2m, cloudcover AS arr_cloudcover,
       wind_direction_10m AS arr_wind_direction_10m, weather_code AS arr_weather_code
FROM clean_flights ASOF LEFT JOIN readings ON airport_iata = arr_airport AND arr_time_sched >= weather_timestamp
WHERE arr_airport = 'qxd'
