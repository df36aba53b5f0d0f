-- uses: marker_positions
SELECT dep_airport, count(*) AS n_markers, min(map_lat) AS min_lat, max(map_lat) AS max_lat,
       min(map_lon) AS min_lon, max(map_lon) AS max_lon
FROM marker_positions
GROUP BY ALL
