-- uses: upcoming_departures, latest_forecast_hours
SELECT f.* EXCLUDE (fetched_at),
       temperature_2m AS temperature_2m_dep, precipitation AS precipitation_dep, wind_speed_10m AS wind_speed_10m_dep,
       wind_gusts_10m AS wind_gusts_10m_dep, pressure_msl AS pressure_msl_dep,
       relative_humidity_2m AS relative_humidity_2m_dep, cloudcover AS cloudcover_dep,
       wind_direction_10m AS wind_direction_10m_dep, weather_code AS weather_code_dep,
       w.weather_timestamp IS NOT NULL AS has_weather
FROM upcoming_departures f
LEFT JOIN latest_forecast_hours w
       ON w.airport_iata = f.dep_airport AND w.weather_timestamp = date_trunc('hour', f.dep_time_sched)
QUALIFY row_number() OVER (
    PARTITION BY dep_airport, dep_time_sched, arr_airport, arr_time_sched ORDER BY ingest_seq) = 1
