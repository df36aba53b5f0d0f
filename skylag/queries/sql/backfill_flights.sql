-- uses: backfilled_departures, sold_departures
SELECT batch.*, CASE WHEN ingest_seq IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM backfilled_departures batch LEFT JOIN sold_departures USING (flight_iata, dep_airport, dep_time_sched)
UNION ALL
SELECT * EXCLUDE (ingest_seq), 'kept'
FROM sold_departures ANTI JOIN backfilled_departures USING (flight_iata, dep_airport, dep_time_sched)
WHERE flight_iata IS NOT NULL AND dep_airport IS NOT NULL AND dep_time_sched IS NOT NULL
