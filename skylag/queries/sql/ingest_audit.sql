-- uses: history_records, incomplete_records
SELECT lower(trim(h.airport_iata)) AS airport_iata, h.direction, count(*) AS n_records,
       count(*) - count(DISTINCT (r.flight_iata, dep_time_sched)) AS n_repeats,
       count(DISTINCT (dep_airport, dep_time_sched, arr_airport, arr_time_sched)) AS n_physical,
       count(*) FILTER (arr_delay > 0) AS n_delayed,
       count(*) FILTER (dep_time_sched IS NULL OR arr_time_sched IS NULL) AS n_bad_time,
       count(lacking) AS n_incomplete
FROM history_records r
JOIN history_responses h USING (response_id)
LEFT JOIN incomplete_records USING (response_id, position)
GROUP BY 1, 2
