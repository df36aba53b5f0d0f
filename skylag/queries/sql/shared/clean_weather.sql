SELECT ingest_seq, lower(trim(airport_iata)) AS airport_iata, weather_timestamp,
       @present(temperature_2m) AS temperature_2m, @present(precipitation) AS precipitation,
       @present(wind_speed_10m) AS wind_speed_10m, @present(wind_gusts_10m) AS wind_gusts_10m,
       @present(pressure_msl) AS pressure_msl, @present(relative_humidity_2m) AS relative_humidity_2m,
       @present(cloudcover) AS cloudcover, @present(wind_direction_10m) AS wind_direction_10m,
       weather_code
FROM weather
