-- uses: expected_duration
SELECT count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
       var_pop(label) FILTER (is_train) AS train_variance, var_pop(label) FILTER (NOT is_train) AS test_variance
FROM (
    SELECT flight_time_diff_sec AS label,
           row_number() OVER (ORDER BY first_seen, ingest_seq) <= 80 * count(*) OVER () // 100 AS is_train
    FROM expected_duration WHERE flight_time_diff_sec IS NOT NULL
)
