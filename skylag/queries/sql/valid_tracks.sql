-- uses: airport_selection
SELECT min(ingest_seq) AS ingest_seq, * EXCLUDE (ingest_seq) FROM (
    SELECT ingest_seq, upper(trim(query_airport_icao)) AS query_airport_icao, direction, day_utc, icao24,
           CASE WHEN callsign <> '' THEN trim(callsign) END AS callsign,
           upper(trim(est_departure_airport)) AS origin_airport_icao,
           upper(trim(est_arrival_airport)) AS destination_airport_icao,
           first_seen, last_seen, last_seen - first_seen AS real_flight_time_sec
    FROM tracks
)
WHERE query_airport_icao IN (SELECT icao FROM airport_selection)
  AND (origin_airport_icao IN (SELECT icao FROM airport_selection)
       OR destination_airport_icao IN (SELECT icao FROM airport_selection))
  AND destination_airport_icao IS NOT NULL AND real_flight_time_sec BETWEEN 601 AND 35999
GROUP BY ALL
