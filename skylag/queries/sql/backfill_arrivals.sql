-- uses: history_records
SELECT * FROM (
    SELECT * EXCLUDE (response_id, position, direction) REPLACE (
        coalesce(dep_time_actual, dep_time_sched) AS dep_time_actual,
        coalesce(arr_time_actual, arr_time_sched) AS arr_time_actual)
    FROM history_records
    WHERE direction = 'arrival'
    QUALIFY row_number() OVER (PARTITION BY flight_iata, dep_time_sched ORDER BY response_id, position) = 1
)
WHERE COLUMNS(*) IS NOT NULL
