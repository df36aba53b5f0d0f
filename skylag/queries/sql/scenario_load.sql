SELECT * EXCLUDE (typed_route) REPLACE (coalesce(flight_id, typed_route || '-' || takeoff_ts) AS flight_id)
FROM (
    SELECT ingest_seq, flight_id, origin.icao || '-' || destination.icao AS typed_route,
           upper(trim(origin.icao)) AS origin_icao,
           @present(origin.lat) AS origin_lat, @present(origin.lon) AS origin_lon,
           upper(trim(destination.icao)) AS dest_icao,
           @present(destination.lat) AS dest_lat, @present(destination.lon) AS dest_lon,
           floor(epoch(@time(takeoff_iso)))::BIGINT AS takeoff_ts,
           floor(epoch(@time(landing_iso)))::BIGINT AS landing_ts
    FROM scenarios
)
WHERE COLUMNS(* EXCLUDE (flight_id)) IS NOT NULL
