-- uses: timetable_flights
SELECT * EXCLUDE (airport_iata) FROM (
    SELECT * FROM timetable_flights
    WHERE fetched_at <= TIMESTAMP '2026-01-11 06:00:00'
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY airport_iata)
)
WHERE dep_time_sched BETWEEN TIMESTAMP '2026-01-11 06:00:00' AND TIMESTAMP '2026-01-14 06:00:00'
  AND arr_time_sched IS NOT NULL
