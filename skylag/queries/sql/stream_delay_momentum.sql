-- uses: physical_flights
SELECT dep_airport, count(*)::INT AS n_recent, max(dep_time_sched) AS last_departure,
       CASE WHEN count(dep_delay) = 10 THEN avg(dep_delay) END AS prev_10_avg_delay
FROM (
    SELECT * FROM physical_flights
    WHERE dep_airport IS NOT NULL AND dep_time_sched IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dep_airport ORDER BY dep_time_sched DESC, ingest_seq DESC) <= 10
)
GROUP BY dep_airport
