-- uses: physical_flights
SELECT dep_airport, arr_airport, count(*) AS n_flights, count(*) FILTER (arr_delay > 0) AS n_arr_delayed,
       count(*) FILTER (arr_delay > 5) AS n_arr_over_5, count(*) FILTER (dep_delay > 5) AS n_dep_over_5,
       n_arr_delayed / n_flights AS delayed_share
FROM physical_flights
GROUP BY 1, 2
