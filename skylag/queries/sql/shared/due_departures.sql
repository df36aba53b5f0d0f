-- uses: history_records
SELECT flight_iata, airline, dep_airport, dep_time_sched, dep_delay, arr_airport, arr_time_sched, arr_delay
FROM history_records JOIN history_responses USING (response_id, direction)
WHERE direction = 'departure' AND date_from = DATE '2026-01-07' AND date_to = DATE '2026-01-07'
QUALIFY row_number() OVER (PARTITION BY flight_iata, dep_airport, dep_time_sched ORDER BY response_id, position) = 1
