-- uses: clean_flights
SELECT *, count(*) OVER copies AS n_copies FROM clean_flights
WINDOW copies AS (PARTITION BY flight_iata, dep_time_sched)
QUALIFY ingest_seq = min(ingest_seq) OVER copies
