-- uses: history_records, clean_flights
SELECT response_id, flight_iata, airline, dep_airport, dep_time_sched, dep_delay, arr_airport, arr_time_sched, arr_delay
FROM history_records r
ANTI JOIN clean_flights f
     ON f.flight_iata IS NOT DISTINCT FROM r.flight_iata AND f.dep_airport IS NOT DISTINCT FROM r.dep_airport
    AND f.dep_time_sched IS NOT DISTINCT FROM r.dep_time_sched
WHERE direction = 'departure'
QUALIFY row_number() OVER (PARTITION BY flight_iata, dep_airport, dep_time_sched ORDER BY response_id, position) = 1
