-- uses: airport_catalog
SELECT icao, row_number() OVER (ORDER BY icao) AS sort_rank,
       count(*) FILTER (by_track) AS n_track_mentions, count(*) FILTER (NOT by_track) AS n_scenario_mentions
FROM (
    SELECT upper(trim(unnest([query_airport_icao, est_departure_airport, est_arrival_airport]))) AS icao,
           true AS by_track
    FROM tracks
    UNION ALL SELECT upper(trim(unnest([origin.icao, destination.icao]))), false FROM scenarios
)
WHERE icao NOT IN (SELECT icao FROM airport_catalog) AND icao IS NOT NULL
GROUP BY icao
