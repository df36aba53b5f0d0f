-- uses: physical_flights, join_departure_weather
SELECT ingest_seq, f.dep_airport, f.dep_time_sched, f.dep_delay, arr_delay,
       wind_gusts_10m_dep, precipitation_dep, wind_speed_10m_dep
FROM physical_flights f JOIN join_departure_weather USING (ingest_seq)
WHERE wind_gusts_10m_dep > 15 OR precipitation_dep > 2.5 OR wind_speed_10m_dep > 10
