-- uses: valid_tracks, expected_duration, airport_catalog, event_snapshots
SELECT t.ingest_seq, icao24, callsign, t.origin_airport_icao, t.destination_airport_icao,
       t.first_seen AS expected_takeoff_time_utc, t.first_seen AS actual_takeoff_time_utc,
       expected_flight_time_sec, t.real_flight_time_sec, flight_time_diff_sec, last_seen AS landing_time_utc, day_utc,
       o.name AS origin_airport_name, o.latitude_deg AS origin_lat, o.longitude_deg AS origin_lon,
       d.name AS dest_airport_name, d.latitude_deg AS dest_lat, d.longitude_deg AS dest_lon,
       query_airport_icao, direction, baseline_source, w.* EXCLUDE (kind, ingest_seq)
FROM valid_tracks t
JOIN expected_duration e ON e.ingest_seq = t.ingest_seq
LEFT JOIN airport_catalog o ON o.icao = t.origin_airport_icao
LEFT JOIN airport_catalog d ON d.icao = t.destination_airport_icao
LEFT JOIN event_snapshots w ON w.kind = 'track' AND w.ingest_seq = t.ingest_seq
