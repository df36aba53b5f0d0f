-- uses: feed_hours, readings
WITH editions AS (
    SELECT * EXCLUDE (response_id, feed, position) FROM feed_hours
    WHERE feed = 'forecast' AND weather_timestamp >= fetched_at
    QUALIFY row_number() OVER (
        PARTITION BY airport_iata, fetched_at, weather_timestamp ORDER BY response_id DESC, position) = 1
), forecasts AS (
    FROM editions UNPIVOT INCLUDE NULLS (
        forecast FOR variable IN (COLUMNS(* EXCLUDE (airport_iata, fetched_at, weather_timestamp))))
), truths AS (
    FROM readings UNPIVOT (truth FOR variable IN (COLUMNS(* EXCLUDE (airport_iata, weather_timestamp))))
), errors AS (
    SELECT airport_iata, ((epoch_us(weather_timestamp) - epoch_us(fetched_at)) // 86400000000)::INT AS lead_days,
           variable,
           CASE WHEN NOT (isfinite(forecast) AND isfinite(truth)) THEN NULL
                WHEN variable = 'weather_code' THEN (forecast <> truth)::DOUBLE
                WHEN variable = 'wind_direction_10m' THEN forecast - truth - 360 * floor((forecast - truth + 180) / 360)
                ELSE forecast - truth END AS error
    FROM forecasts LEFT JOIN truths USING (airport_iata, weather_timestamp, variable)
)
SELECT airport_iata, lead_days, variable, count(*) AS n_forecasts, count(error) AS n_pairs, avg(error) AS bias,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY ALL
