-- uses: predictions_upsert
SELECT upper(dep_airport) AS dep_airport,
       row_number() OVER (PARTITION BY dep_airport ORDER BY dep_time_sched, flight_iata) AS board_rank,
       flight_iata, airline, upper(arr_airport) AS arr_airport, dep_time_sched, predicted_dep_delay,
       @severity(predicted_dep_delay) AS severity
FROM predictions_upsert
