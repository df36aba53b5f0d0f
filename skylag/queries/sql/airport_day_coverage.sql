-- uses: airport_selection
SELECT icao, d.day_utc, epoch(d.day_utc)::BIGINT AS begin_ts, epoch(d.day_utc + 1)::BIGINT - 1 AS end_ts,
       count(*) FILTER (direction = 'departure') AS n_departures, count(*) FILTER (direction = 'arrival') AS n_arrivals
FROM (SELECT icao, DATE '2026-01-11' - unnest([3, 2, 1]) AS day_utc FROM airport_selection) d
LEFT JOIN tracks t ON upper(trim(query_airport_icao)) = icao AND t.day_utc = d.day_utc
GROUP BY 1, 2
