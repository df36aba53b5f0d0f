-- uses: physical_flights, join_departure_weather, time_features
SELECT ingest_seq, f.dep_time_sched,
       (f.dep_airport IS NOT DISTINCT FROM 'qxa')::INT AS dep_airport_qxa,
       (f.dep_airport IS NOT DISTINCT FROM 'qxb')::INT AS dep_airport_qxb,
       (f.dep_airport IS NOT DISTINCT FROM 'qxc')::INT AS dep_airport_qxc,
       (f.dep_airport IS NOT DISTINCT FROM 'qxe')::INT AS dep_airport_qxe,
       (f.dep_airport IS NOT DISTINCT FROM 'qxf')::INT AS dep_airport_qxf,
       (f.dep_airport IS NOT DISTINCT FROM 'qxg')::INT AS dep_airport_qxg,
       (f.dep_airport IS NOT DISTINCT FROM 'qxh')::INT AS dep_airport_qxh,
       (f.dep_airport IS NOT DISTINCT FROM 'qxi')::INT AS dep_airport_qxi,
       (f.dep_airport IS NOT DISTINCT FROM 'qxj')::INT AS dep_airport_qxj,
       temperature_2m_dep, precipitation_dep, wind_speed_10m_dep, wind_gusts_10m_dep, pressure_msl_dep,
       relative_humidity_2m_dep, cloudcover_dep, weather_code_dep,
       sin(radians(wind_direction_10m_dep)) AS wind_dir_sin_dep,
       cos(radians(wind_direction_10m_dep)) AS wind_dir_cos_dep,
       dep_hour_sin, dep_hour_cos, arr_hour_sin, arr_hour_cos, ln(1 + @clipped(f.dep_delay)) AS label
FROM physical_flights f JOIN join_departure_weather USING (ingest_seq) JOIN time_features USING (ingest_seq)
