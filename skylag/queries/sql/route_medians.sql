-- uses: valid_tracks
SELECT origin_airport_icao, destination_airport_icao, count(*) AS n_tracks,
       median(real_flight_time_sec) AS route_median_sec,
       (SELECT median(real_flight_time_sec) FROM valid_tracks) AS overall_median_sec
FROM valid_tracks
WHERE origin_airport_icao IS NOT NULL
GROUP BY 1, 2
