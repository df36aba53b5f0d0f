-- uses: due_departures, clean_flights
SELECT * FROM due_departures d
ANTI JOIN clean_flights f
     ON f.flight_iata IS NOT DISTINCT FROM d.flight_iata AND f.dep_airport IS NOT DISTINCT FROM d.dep_airport
    AND f.dep_time_sched IS NOT DISTINCT FROM d.dep_time_sched
