-- uses: valid_tracks, airport_catalog, scenario_load, track_weather_hours
WITH events AS (
    SELECT 'track' AS kind, * FROM (
        SELECT ingest_seq, 'origin' AS side, origin_airport_icao AS icao, first_seen AS event_sec FROM valid_tracks
        UNION ALL SELECT ingest_seq, 'dest', destination_airport_icao, last_seen FROM valid_tracks
    )
    WHERE icao IN (SELECT icao FROM airport_catalog WHERE latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL)
    UNION ALL SELECT 'scenario', ingest_seq, 'origin', origin_icao, takeoff_ts FROM scenario_load
    UNION ALL SELECT 'scenario', ingest_seq, 'dest', dest_icao, landing_ts FROM scenario_load
), instants AS (
    SELECT *, unnest(['t0', 'tminus15', 'tminus30']) AS lag_name, event_sec - unnest([0, 900, 1800]) AS sec,
           86400 * floor(event_sec / 86400)::BIGINT AS midnight
    FROM events
), surrounded AS (
    SELECT i.*, CASE WHEN a.epoch_sec >= midnight - 86400 THEN a END AS earlier,
           CASE WHEN b.epoch_sec < midnight + 86400 THEN b END AS later,
           a.epoch_sec = sec AS is_exact, (sec - a.epoch_sec) / (b.epoch_sec - a.epoch_sec) AS alpha
    FROM instants i
    ASOF LEFT JOIN track_weather_hours a ON a.icao = i.icao AND i.sec >= a.epoch_sec
    ASOF LEFT JOIN track_weather_hours b ON b.icao = i.icao AND i.sec < b.epoch_sec
), estimates AS (
    SELECT kind, ingest_seq, 'wx_' || side || '_' || lag_name AS slot,
           @blend(temperature_2m) AS temperature_2m, @blend(relative_humidity_2m) AS relative_humidity_2m,
           @blend(precipitation) AS precipitation, @blend(cloud_cover) AS cloud_cover, @blend(visibility) AS visibility,
           @blend(pressure_msl) AS pressure_msl, @blend(wind_speed_10m) AS wind_speed_10m,
           @blend(wind_direction_10m) AS wind_direction_10m, @blend(wind_gusts_10m) AS wind_gusts_10m,
           @nearest(weather_code) AS weather_code
    FROM surrounded
)
PIVOT estimates
ON slot IN ('wx_origin_t0', 'wx_origin_tminus15', 'wx_origin_tminus30',
            'wx_dest_t0', 'wx_dest_tminus15', 'wx_dest_tminus30')
USING first(temperature_2m) AS temperature_2m, first(relative_humidity_2m) AS relative_humidity_2m,
      first(precipitation) AS precipitation, first(cloud_cover) AS cloud_cover, first(visibility) AS visibility,
      first(pressure_msl) AS pressure_msl, first(wind_speed_10m) AS wind_speed_10m,
      first(wind_direction_10m) AS wind_direction_10m, first(wind_gusts_10m) AS wind_gusts_10m,
      first(weather_code) AS weather_code
GROUP BY kind, ingest_seq
