-- uses: clean_flights
SELECT * FROM clean_flights WHERE dep_time_sched::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-01-07'
