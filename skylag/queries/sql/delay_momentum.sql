-- uses: physical_flights
SELECT ingest_seq, dep_airport, dep_time_sched, dep_delay, avg(dep_delay) OVER previous AS prev_10_avg_delay
FROM physical_flights
WHERE dep_airport IS NOT NULL AND dep_time_sched IS NOT NULL
WINDOW previous AS (
    PARTITION BY dep_airport ORDER BY dep_time_sched, ingest_seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(dep_delay) OVER previous = 10
