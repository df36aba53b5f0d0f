SELECT * FROM (
    SELECT * REPLACE (
        upper(trim(flight_iata)) AS flight_iata, lower(trim(dep_airport)) AS dep_airport,
        lower(trim(arr_airport)) AS arr_airport, @present(predicted_dep_delay) AS predicted_dep_delay)
    FROM prediction_log
)
WHERE flight_iata IS NOT NULL AND dep_airport IS NOT NULL AND dep_time_sched IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_iata, dep_airport, dep_time_sched ORDER BY inference_timestamp DESC, ingest_seq DESC) = 1
