-- uses: track_weather_hours
WITH recent AS (
    SELECT * FROM track_weather_hours
    WHERE epoch_sec >= epoch(DATE '2026-01-10') AND epoch_sec < epoch(DATE '2026-01-12')
), instants AS (
    SELECT *, TIMESTAMP '2026-01-11 06:00:00' + to_minutes(offset_min) AS outlook_time,
           epoch(outlook_time)::BIGINT AS sec
    FROM (SELECT icao, unnest([0, 30, 60, 120, 180]) AS offset_min FROM (SELECT DISTINCT icao FROM recent))
)
SELECT *, @description(weather_code) AS description FROM (
    SELECT icao, offset_min, outlook_time, @blend(temperature_2m) AS temperature_2m,
           @blend(wind_speed_10m) AS wind_speed_10m, @blend(precipitation) AS precipitation,
           @nearest(weather_code) AS weather_code
    FROM (
        SELECT i.*, a AS earlier, b AS later, a.epoch_sec = sec AS is_exact,
               (sec - a.epoch_sec) / (b.epoch_sec - a.epoch_sec) AS alpha
        FROM instants i
        ASOF LEFT JOIN recent a ON a.icao = i.icao AND i.sec >= a.epoch_sec
        ASOF LEFT JOIN recent b ON b.icao = i.icao AND i.sec < b.epoch_sec
    )
)
