SELECT ingest_seq,
       date_trunc('hour', dep_time_sched) AS dep_time_hour, hour(dep_time_sched)::INT AS dep_hour,
       (isodow(dep_time_sched) - 1)::INT AS dep_weekday, sin(@hour_angle(dep_time_sched)) AS dep_hour_sin,
       cos(@hour_angle(dep_time_sched)) AS dep_hour_cos, @day_part(dep_time_sched) AS dep_bin,
       date_trunc('hour', arr_time_sched) AS arr_time_hour, hour(arr_time_sched)::INT AS arr_hour,
       (isodow(arr_time_sched) - 1)::INT AS arr_weekday, sin(@hour_angle(arr_time_sched)) AS arr_hour_sin,
       cos(@hour_angle(arr_time_sched)) AS arr_hour_cos, @day_part(arr_time_sched) AS arr_bin
FROM flights
