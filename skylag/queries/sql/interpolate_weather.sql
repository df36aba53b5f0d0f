-- uses: clean_flights, readings
SELECT ingest_seq, dep_airport, dep_time_sched,
       CASE WHEN is_exact THEN 'exact' WHEN alpha IS NOT NULL THEN 'blend'
            WHEN coalesce(earlier.airport_iata, later.airport_iata) IS NULL THEN 'none' ELSE 'edge' END AS method,
       @blend(temperature_2m) AS temperature_2m, @blend(precipitation) AS precipitation,
       @blend(wind_speed_10m) AS wind_speed_10m, @blend(wind_gusts_10m) AS wind_gusts_10m,
       @blend(pressure_msl) AS pressure_msl, @blend(relative_humidity_2m) AS relative_humidity_2m,
       @blend(cloudcover) AS cloudcover, @blend(wind_direction_10m) AS wind_direction_10m,
       @nearest(weather_code) AS weather_code
FROM (
    SELECT f.*, a AS earlier, b AS later, a.weather_timestamp = dep_time_sched AS is_exact,
           epoch_us(dep_time_sched - a.weather_timestamp) / epoch_us(b.weather_timestamp - a.weather_timestamp) AS alpha
    FROM clean_flights f
    ASOF LEFT JOIN readings a ON a.airport_iata = dep_airport AND dep_time_sched >= a.weather_timestamp
    ASOF LEFT JOIN readings b ON b.airport_iata = dep_airport AND dep_time_sched < b.weather_timestamp
)
