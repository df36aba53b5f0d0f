-- uses: join_route_weather, time_features
SELECT ingest_seq, w.dep_time_sched,
       (w.dep_airport = 'qxa')::INT AS dep_airport_qxa, (w.dep_airport = 'qxb')::INT AS dep_airport_qxb,
       (w.dep_airport = 'qxc')::INT AS dep_airport_qxc, (w.dep_airport = 'qxd')::INT AS dep_airport_qxd,
       (w.dep_airport = 'qxe')::INT AS dep_airport_qxe, (w.dep_airport = 'qxf')::INT AS dep_airport_qxf,
       temperature_2m_dep, precipitation_dep, wind_speed_10m_dep, wind_gusts_10m_dep, pressure_msl_dep,
       relative_humidity_2m_dep, cloudcover_dep, weather_code_dep,
       sin(radians(wind_direction_10m_dep)) AS wind_dir_sin_dep,
       cos(radians(wind_direction_10m_dep)) AS wind_dir_cos_dep,
       temperature_2m_arr, precipitation_arr, wind_speed_10m_arr, wind_gusts_10m_arr, pressure_msl_arr,
       relative_humidity_2m_arr, cloudcover_arr, weather_code_arr,
       sin(radians(wind_direction_10m_arr)) AS wind_dir_sin_arr,
       cos(radians(wind_direction_10m_arr)) AS wind_dir_cos_arr,
       dep_hour_sin, dep_hour_cos, arr_hour_sin, arr_hour_cos,
       @log_delay(dep_delay) AS dep_label, @log_delay(arr_delay) AS arr_label
FROM join_route_weather w JOIN flights USING (ingest_seq) JOIN time_features USING (ingest_seq)
WHERE w.dep_airport IN ('qxa', 'qxb', 'qxc', 'qxd', 'qxe', 'qxf') AND w.dep_time_sched IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY w.dep_airport, w.dep_time_sched, w.arr_time_sched ORDER BY ingest_seq) = 1
