SELECT response_id, feed, fetched_at, position, airport_iata, @time(sent) AS weather_timestamp,
       @present(temperature_2m) AS temperature_2m, @present(precipitation) AS precipitation,
       @present(wind_speed_10m) AS wind_speed_10m, @present(wind_gusts_10m) AS wind_gusts_10m,
       @present(pressure_msl) AS pressure_msl, @present(relative_humidity_2m) AS relative_humidity_2m,
       @present(cloudcover) AS cloudcover, @present(wind_direction_10m) AS wind_direction_10m,
       weather_code
FROM (
    SELECT response_id, feed, fetched_at, lower(trim(airport_iata)) AS airport_iata,
           (generate_subscripts(hourly.time, 1) - 1)::INT AS position, unnest(hourly.time) AS sent,
           unnest(hourly.temperature_2m) AS temperature_2m, unnest(hourly.precipitation) AS precipitation,
           unnest(hourly.wind_speed_10m) AS wind_speed_10m, unnest(hourly.wind_gusts_10m) AS wind_gusts_10m,
           unnest(hourly.pressure_msl) AS pressure_msl, unnest(hourly.relative_humidity_2m) AS relative_humidity_2m,
           unnest(hourly.cloudcover) AS cloudcover, unnest(hourly.wind_direction_10m) AS wind_direction_10m,
           unnest(hourly.weather_code) AS weather_code
    FROM weather_responses
    WHERE len(list_distinct([
        len(hourly.time),
        len(hourly.temperature_2m), len(hourly.precipitation), len(hourly.wind_speed_10m), len(hourly.wind_gusts_10m),
        len(hourly.pressure_msl), len(hourly.relative_humidity_2m), len(hourly.cloudcover),
        len(hourly.wind_direction_10m), len(hourly.weather_code)])) = 1
)
WHERE weather_timestamp IS NOT NULL
