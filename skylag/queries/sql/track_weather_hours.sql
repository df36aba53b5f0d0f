SELECT icao, epoch_sec,
       @present(temperature_2m) AS temperature_2m, @present(relative_humidity_2m) AS relative_humidity_2m,
       @present(precipitation) AS precipitation, @present(cloud_cover) AS cloud_cover,
       @present(visibility) AS visibility, @present(pressure_msl) AS pressure_msl,
       @present(wind_speed_10m) AS wind_speed_10m, @present(wind_direction_10m) AS wind_direction_10m,
       @present(wind_gusts_10m) AS wind_gusts_10m,
       weather_code
FROM (
    SELECT payload_id, upper(trim(icao)) AS icao,
           generate_subscripts(hourly.time, 1) AS position, unnest(hourly.time) AS epoch_sec,
           unnest(hourly.temperature_2m) AS temperature_2m, unnest(hourly.relative_humidity_2m) AS relative_humidity_2m,
           unnest(hourly.precipitation) AS precipitation, unnest(hourly.cloud_cover) AS cloud_cover,
           unnest(hourly.visibility) AS visibility, unnest(hourly.pressure_msl) AS pressure_msl,
           unnest(hourly.wind_speed_10m) AS wind_speed_10m, unnest(hourly.wind_direction_10m) AS wind_direction_10m,
           unnest(hourly.wind_gusts_10m) AS wind_gusts_10m,
           unnest(hourly.weather_code) AS weather_code
    FROM track_weather
    WHERE len(list_distinct([
        len(hourly.time),
        len(hourly.temperature_2m), len(hourly.relative_humidity_2m), len(hourly.precipitation),
        len(hourly.cloud_cover), len(hourly.visibility), len(hourly.pressure_msl), len(hourly.wind_speed_10m),
        len(hourly.wind_direction_10m), len(hourly.wind_gusts_10m),
        len(hourly.weather_code)])) = 1
)
WHERE epoch_sec IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao, epoch_sec ORDER BY payload_id, position) = 1
