-- uses: dedup_flights, readings
SELECT ingest_seq, flight_iata, dep_airport, dep_time_sched, dep_delay, arr_delay,
       weather_timestamp AS dep_weather_timestamp,
       temperature_2m AS dep_temperature_2m, precipitation AS dep_precipitation, wind_speed_10m AS dep_wind_speed_10m,
       wind_gusts_10m AS dep_wind_gusts_10m, pressure_msl AS dep_pressure_msl,
       relative_humidity_2m AS dep_relative_humidity_2m, cloudcover AS dep_cloudcover,
       wind_direction_10m AS dep_wind_direction_10m, weather_code AS dep_weather_code
FROM dedup_flights ASOF LEFT JOIN readings ON airport_iata = dep_airport AND dep_time_sched >= weather_timestamp
