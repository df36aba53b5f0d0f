-- uses: clean_flights, fill_station_gaps
WITH ground AS (
    SELECT * FROM fill_station_gaps
    QUALIFY row_number() OVER (PARTITION BY airport_iata, reading_time ORDER BY station_id) = 1
)
SELECT ingest_seq, dep_airport, arr_airport, arr_time_sched,
       d.temp AS dest_temp, d.wspd AS dest_wind, o.temp AS origin_temp, o.wspd AS origin_wind
FROM clean_flights
ASOF LEFT JOIN ground d ON d.airport_iata = arr_airport AND arr_time_sched >= d.reading_time
ASOF LEFT JOIN ground o ON o.airport_iata = dep_airport AND arr_time_sched >= o.reading_time
