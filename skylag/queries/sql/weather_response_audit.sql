-- uses: feed_hours
SELECT *, bool_and(outcome <> 'ok') OVER (PARTITION BY airport_iata, feed, start_date, end_date) AS needs_refetch
FROM (
    SELECT response_id, lower(trim(airport_iata)) AS airport_iata, feed, start_date, end_date,
           CASE WHEN coalesce(len(hourly.time), 0) = 0 THEN 'failed'
                WHEN len(list_distinct([
                    len(hourly.time),
                    len(hourly.temperature_2m), len(hourly.precipitation), len(hourly.wind_speed_10m),
                    len(hourly.wind_gusts_10m), len(hourly.pressure_msl), len(hourly.relative_humidity_2m),
                    len(hourly.cloudcover), len(hourly.wind_direction_10m), len(hourly.weather_code)])) > 1
                THEN 'ragged'
                ELSE 'ok' END AS outcome,
           coalesce(n, 0) AS n_hours
    FROM weather_responses
    LEFT JOIN (SELECT response_id, count(*) AS n FROM feed_hours GROUP BY ALL) USING (response_id)
)
