-- uses: clean_flights
SELECT *, count(*) OVER copies AS n_copies, count(DISTINCT flight_iata) OVER copies AS n_numbers FROM clean_flights
WINDOW copies AS (PARTITION BY dep_airport, dep_time_sched, arr_airport, arr_time_sched)
QUALIFY ingest_seq = min(ingest_seq) OVER copies
