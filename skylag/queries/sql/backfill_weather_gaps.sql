-- uses: first_archive_hours, resolve_coordinates, airports_missing_weather
SELECT airport_iata, weather_timestamp, temperature_2m, precipitation, wind_speed_10m, lat, lon
FROM first_archive_hours JOIN resolve_coordinates USING (airport_iata)
JOIN airports_missing_weather USING (airport_iata)
WHERE weather_timestamp::DATE BETWEEN (SELECT min(dep_time_sched)::DATE FROM flights)
                                  AND (SELECT max(dep_time_sched)::DATE FROM flights)
