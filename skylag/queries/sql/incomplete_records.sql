-- uses: history_records
SELECT response_id, position, flight_iata, concat_ws(', ',
       CASE WHEN flight_iata IS NULL THEN 'flight_iata' END, CASE WHEN airline IS NULL THEN 'airline' END,
       CASE WHEN dep_airport IS NULL THEN 'dep_airport' END, CASE WHEN dep_time_sched IS NULL THEN 'dep_time_sched' END,
       CASE WHEN dep_delay IS NULL THEN 'dep_delay' END, CASE WHEN arr_airport IS NULL THEN 'arr_airport' END,
       CASE WHEN arr_time_sched IS NULL THEN 'arr_time_sched' END, CASE WHEN arr_delay IS NULL THEN 'arr_delay' END
       ) AS lacking
FROM history_records
WHERE lacking <> ''
