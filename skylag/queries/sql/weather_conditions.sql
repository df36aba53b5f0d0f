-- uses: readings
SELECT airport_iata, weather_timestamp, weather_code, @description(weather_code) AS description,
       @compass(wind_direction_10m) AS wind_compass
FROM readings
