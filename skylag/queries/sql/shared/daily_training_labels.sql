-- uses: clean_flights, history_records
SELECT dep_airport, dep_time_sched, arr_airport, arr_time_sched, ln(1 + @clipped(dep_delay)) AS label
FROM (
    SELECT *, 0 AS load FROM clean_flights
    UNION ALL BY NAME
    SELECT r.*, 1 AS load
    FROM history_records r
    JOIN history_responses h USING (response_id)
    ANTI JOIN clean_flights f
         ON f.flight_iata IS NOT DISTINCT FROM r.flight_iata AND f.dep_airport IS NOT DISTINCT FROM r.dep_airport
        AND f.dep_time_sched IS NOT DISTINCT FROM r.dep_time_sched
    WHERE h.direction = 'departure' AND date_from = DATE '2026-01-07' AND date_to = DATE '2026-01-07'
    QUALIFY row_number() OVER (PARTITION BY flight_iata, dep_airport, dep_time_sched ORDER BY response_id, position) = 1
)
QUALIFY row_number() OVER (
    PARTITION BY dep_airport, dep_time_sched, arr_airport, arr_time_sched
    ORDER BY load, ingest_seq, response_id, position) = 1
