-- uses: sold_departures
WITH last_words AS (
    SELECT model_path, upper(trim(flight_iata)) AS flight_iata, lower(trim(dep_airport)) AS dep_airport, dep_time_sched,
           predicted_dep_delay AS predicted
    FROM prediction_log
    QUALIFY row_number() OVER (
        PARTITION BY model_path, upper(trim(flight_iata)), lower(trim(dep_airport)), dep_time_sched
        ORDER BY inference_timestamp DESC, ingest_seq DESC) = 1
), measured AS (
    SELECT model_path, count(*) AS n_pairs, avg(abs(predicted - dep_delay)) AS mae,
           sqrt(avg((predicted - dep_delay) ** 2)) AS rmse,
           CASE WHEN count(DISTINCT dep_delay) > 1
                THEN 1 - avg((predicted - dep_delay) ** 2) / var_pop(dep_delay) END AS r2
    FROM last_words JOIN sold_departures USING (flight_iata, dep_airport, dep_time_sched)
    WHERE @present(predicted) IS NOT NULL AND dep_delay IS NOT NULL
    GROUP BY model_path
)
SELECT *, (row_number() OVER (ORDER BY round(mae, 9), model_path))::INT AS mae_rank,
       (row_number() OVER (ORDER BY round(r2, 9) DESC NULLS LAST, model_path))::INT AS r2_rank,
       r2_rank = 1 AND r2 IS NOT NULL AS is_winner
FROM measured
