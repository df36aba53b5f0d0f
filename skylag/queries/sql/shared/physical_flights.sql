-- uses: clean_flights
SELECT * FROM clean_flights
QUALIFY row_number() OVER (
    PARTITION BY dep_airport, dep_time_sched, arr_airport, arr_time_sched ORDER BY ingest_seq) = 1
