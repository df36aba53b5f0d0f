WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY reading_time) AS n
    FROM (SELECT DISTINCT station_id, reading_time, lower(trim(airport_iata)) AS airport_iata,
                 @present(temp) AS temp, @present(wspd) AS wspd FROM station_readings)
), temps AS (
    SELECT * FROM numbered WHERE temp IS NOT NULL
), winds AS (
    SELECT * FROM numbered WHERE wspd IS NOT NULL
)
SELECT r.station_id, r.reading_time, r.airport_iata,
       coalesce(r.temp, (t0.temp * (t1.n - r.n) + t1.temp * (r.n - t0.n)) / (t1.n - t0.n), t0.temp, t1.temp) AS temp,
       coalesce(r.wspd, (w0.wspd * (w1.n - r.n) + w1.wspd * (r.n - w0.n)) / (w1.n - w0.n), w0.wspd, w1.wspd) AS wspd,
       r.temp IS NULL AND coalesce(t0.n, t1.n) IS NOT NULL AS temp_filled,
       r.wspd IS NULL AND coalesce(w0.n, w1.n) IS NOT NULL AS wspd_filled
FROM numbered r
ASOF LEFT JOIN temps t0 ON t0.station_id = r.station_id AND r.n > t0.n
ASOF LEFT JOIN temps t1 ON t1.station_id = r.station_id AND r.n < t1.n
ASOF LEFT JOIN winds w0 ON w0.station_id = r.station_id AND r.n > w0.n
ASOF LEFT JOIN winds w1 ON w1.station_id = r.station_id AND r.n < w1.n
