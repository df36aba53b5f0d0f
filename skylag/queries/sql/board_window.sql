-- uses: departure_board
SELECT flight_iata, dep_airport, dep_time_sched, arr_airport, predicted_dep_delay, NOT is_ahead AS is_fallback
FROM (
    SELECT *, dep_time_sched BETWEEN TIMESTAMP '2026-01-11 06:00:00' AND TIMESTAMP '2026-01-12 06:00:00' AS is_ahead
    FROM departure_board
)
WINDOW airport AS (PARTITION BY dep_airport)
QUALIFY is_ahead
     OR NOT bool_or(is_ahead) OVER airport
         AND row_number() OVER (airport ORDER BY dep_time_sched DESC, flight_iata) <= 200
