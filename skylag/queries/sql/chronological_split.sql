-- uses: physical_flights
SELECT ingest_seq, dep_time_sched, time_rank, time_rank <= 80 * n // 100 AS is_train_80,
       time_rank <= 95 * n // 100 AS is_train_95
FROM (
    SELECT *, row_number() OVER (ORDER BY dep_time_sched, ingest_seq) AS time_rank, count(*) OVER () AS n
    FROM physical_flights WHERE dep_time_sched IS NOT NULL
)
