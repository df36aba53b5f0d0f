-- uses: chronological_split, training_matrix
WITH cells AS (
    SELECT * FROM (
        SELECT ingest_seq, is_train_80 AS is_train, COLUMNS('_dep$')::DOUBLE
        FROM chronological_split JOIN training_matrix USING (ingest_seq)
    ) UNPIVOT INCLUDE NULLS (reading FOR feature IN (COLUMNS('_dep$')))
), filled AS (
    SELECT ingest_seq, is_train, feature, coalesce(reading, mean) AS reading,
           (count(mean) FILTER (reading IS NULL) OVER (PARTITION BY ingest_seq))::INT AS n_imputed
    FROM (SELECT *, avg(reading) FILTER (is_train) OVER (PARTITION BY feature) AS mean FROM cells)
)
SELECT * EXCLUDE (n_imputed), n_imputed FROM (
    PIVOT filled ON feature IN (
        'temperature_2m_dep', 'precipitation_dep', 'wind_speed_10m_dep', 'wind_gusts_10m_dep', 'pressure_msl_dep',
        'relative_humidity_2m_dep', 'cloudcover_dep', 'weather_code_dep',
        'wind_dir_sin_dep', 'wind_dir_cos_dep')
    USING first(reading)
)
