-- uses: valid_tracks, airport_catalog
SELECT n.icao, n.day_utc, latitude_deg AS lat, longitude_deg AS lon, count(*) AS n_ends
FROM (
    SELECT icao, make_timestamp(sec * 1000000)::DATE - unnest([0, 1]) AS day_utc
    FROM (SELECT origin_airport_icao AS icao, first_seen AS sec FROM valid_tracks
          UNION ALL SELECT destination_airport_icao, last_seen FROM valid_tracks)
) n
JOIN airport_catalog c ON c.icao = n.icao AND latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL
ANTI JOIN track_weather w ON upper(trim(w.icao)) = n.icao AND w.day_utc = n.day_utc
GROUP BY ALL
