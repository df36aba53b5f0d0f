-- uses: departures_with_weather
SELECT dep_airport, CASE WHEN has_weather THEN @description(weather_code_dep) ELSE 'No reading' END AS description,
       count(*) AS n_flights, avg(delay) AS mean_delay, avg((delay > 5)::INT) AS share_over_5,
       avg(delay) - any_value(airport_mean) AS extra_delay
FROM (SELECT *, avg(delay) OVER (PARTITION BY dep_airport) AS airport_mean FROM departures_with_weather)
GROUP BY 1, 2
