-- uses: clean_flights
SELECT r.dep_airport, range_start, range_end, count(ingest_seq) AS n_flights,
       (range_end - range_start + 1 - count(DISTINCT dep_time_sched::DATE))::INT AS n_missing_days
FROM (
    SELECT *, least(range_start + 15, DATE '2026-01-07') AS range_end
    FROM (
        SELECT dep_airport, DATE '2025-01-11' + 16 * unnest(range(23))::INT AS range_start
        FROM (SELECT DISTINCT dep_airport FROM clean_flights WHERE dep_airport IS NOT NULL)
    )
) r
LEFT JOIN clean_flights f ON f.dep_airport = r.dep_airport AND dep_time_sched::DATE BETWEEN range_start AND range_end
GROUP BY 1, 2, 3
