-- uses: latest_forecast_hours
SELECT airport_iata, weather_timestamp,
       (row_number() OVER (PARTITION BY airport_iata ORDER BY weather_timestamp))::INT AS card_rank,
       strftime(weather_timestamp, '%H:%M UTC') AS stamp, @description(weather_code) AS description,
       temperature_2m, wind_speed_10m, @compass(wind_direction_10m) AS wind_compass, precipitation
FROM latest_forecast_hours
WHERE weather_timestamp >= TIMESTAMP '2026-01-11 06:00:00'
QUALIFY card_rank <= 24
