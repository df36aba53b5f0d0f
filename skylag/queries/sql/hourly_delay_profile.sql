-- uses: sold_departures
SELECT dep_airport, hour(dep_time_sched)::INT AS dep_hour, count(*) AS n_flights, avg(dep_delay) AS mean_delay,
       median(dep_delay) AS median_delay, stddev_samp(dep_delay) AS std_delay,
       mean_delay - 0.2 * std_delay AS band_low, mean_delay + 0.2 * std_delay AS band_high
FROM sold_departures
WHERE dep_airport IS NOT NULL AND dep_time_sched IS NOT NULL
GROUP BY 1, 2
