-- uses: marker_positions, departure_board, sold_departures, readings
SELECT m.flight_iata, m.dep_airport, m.dep_time_sched, predicted_dep_delay, map_lat, map_lon,
       hover_text || '<br>Scheduled: ' || strftime(m.dep_time_sched, '%Y-%m-%d %H:%M UTC')
           || '<br>Actual delay: ' || coalesce(dep_delay::VARCHAR, 'n/a') || ' min'
           || '<br>Predicted delay: ' || @tenths(predicted_dep_delay) || ' min'
           || '<br>Temp: ' || @tenths(temperature_2m) || ' °C'
           || '<br>Wind: ' || @tenths(wind_speed_10m) || ' km/h'
           || '<br>Precip: ' || @tenths(precipitation) || ' mm'
           || '<br>Weather code: ' || coalesce(weather_code::VARCHAR, 'n/a') AS hover_text,
       CASE WHEN weather_code BETWEEN 0 AND 3 THEN ['☀️', '🌤️', '⛅', '☁️'][weather_code + 1]
            WHEN weather_code IN (45, 48) THEN '🌫️'
            WHEN weather_code = 51 THEN '🌦️'
            WHEN weather_code IN (53, 55, 56, 57, 61, 63, 65, 80, 81, 82) THEN '🌧️'
            WHEN weather_code IN (66, 67) THEN '🌨️'
            WHEN weather_code IN (71, 73, 75) THEN '❄️'
            WHEN weather_code IN (95, 96, 99) THEN '⛈️'
            ELSE '🌍' END AS icon
FROM marker_positions m
JOIN departure_board USING (flight_iata, dep_airport, dep_time_sched)
LEFT JOIN sold_departures f
       ON f.flight_iata = m.flight_iata AND upper(f.dep_airport) = m.dep_airport AND f.dep_time_sched = m.dep_time_sched
LEFT JOIN readings ON upper(airport_iata) = m.dep_airport AND weather_timestamp = date_trunc('hour', m.dep_time_sched)
