-- uses: upcoming_with_forecast
SELECT ingest_seq, dep_time_sched,
       (dep_airport IS NOT DISTINCT FROM 'qxa')::INT AS dep_airport_qxa,
       (dep_airport IS NOT DISTINCT FROM 'qxb')::INT AS dep_airport_qxb,
       (dep_airport IS NOT DISTINCT FROM 'qxc')::INT AS dep_airport_qxc,
       (dep_airport IS NOT DISTINCT FROM 'qxe')::INT AS dep_airport_qxe,
       (dep_airport IS NOT DISTINCT FROM 'qxf')::INT AS dep_airport_qxf,
       (dep_airport IS NOT DISTINCT FROM 'qxg')::INT AS dep_airport_qxg,
       (dep_airport IS NOT DISTINCT FROM 'qxh')::INT AS dep_airport_qxh,
       (dep_airport IS NOT DISTINCT FROM 'qxi')::INT AS dep_airport_qxi,
       (dep_airport IS NOT DISTINCT FROM 'qxj')::INT AS dep_airport_qxj,
       temperature_2m_dep, precipitation_dep, wind_speed_10m_dep, wind_gusts_10m_dep, pressure_msl_dep,
       relative_humidity_2m_dep, cloudcover_dep, weather_code_dep,
       coalesce(sin(radians(wind_direction_10m_dep)), 0) AS wind_dir_sin_dep,
       coalesce(cos(radians(wind_direction_10m_dep)), 1) AS wind_dir_cos_dep,
       sin(@hour_angle(dep_time_sched)) AS dep_hour_sin, cos(@hour_angle(dep_time_sched)) AS dep_hour_cos,
       sin(@hour_angle(arr_time_sched)) AS arr_hour_sin, cos(@hour_angle(arr_time_sched)) AS arr_hour_cos
FROM upcoming_with_forecast
