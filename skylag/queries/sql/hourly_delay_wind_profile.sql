-- uses: departures_with_weather
SELECT dep_airport, hour(dep_time_sched)::INT AS dep_hour, count(*) AS n_flights,
       count(*) FILTER (has_weather) AS n_with_weather, avg(delay) AS mean_delay, median(delay) AS median_delay,
       stddev_samp(delay) AS std_delay, avg(wind_speed_10m_dep) AS mean_wind
FROM departures_with_weather
GROUP BY 1, 2
