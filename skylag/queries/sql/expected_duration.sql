-- uses: valid_tracks
SELECT ingest_seq, origin_airport_icao, destination_airport_icao, first_seen, real_flight_time_sec,
       CASE WHEN origin_airport_icao IS NOT NULL THEN coalesce(recent, overall) END AS expected_flight_time_sec,
       real_flight_time_sec - expected_flight_time_sec AS flight_time_diff_sec,
       CASE WHEN origin_airport_icao IS NULL THEN 'none' WHEN recent IS NULL THEN 'route' ELSE 'rolling' END
           AS baseline_source
FROM (
    SELECT *, median(real_flight_time_sec) OVER route AS overall,
           median(real_flight_time_sec) OVER (
               route ORDER BY first_seen, ingest_seq ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS recent
    FROM valid_tracks
    WINDOW route AS (PARTITION BY origin_airport_icao, destination_airport_icao)
)
