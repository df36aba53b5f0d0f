-- uses: training_matrix, inference_matrix, chronological_split
WITH sided AS (
    SELECT if(is_train_95, 'train', 'test') AS side, m.* EXCLUDE (ingest_seq, dep_time_sched, label)
    FROM training_matrix m JOIN chronological_split USING (ingest_seq)
    UNION ALL BY NAME SELECT 'upcoming' AS side, * EXCLUDE (ingest_seq, dep_time_sched) FROM inference_matrix
    UNION ALL BY NAME SELECT 'names every feature' AS side
), single AS (
    SELECT unnest(['test', 'upcoming']) AS flight_set, side, feature,
           if(isfinite(raw), round(raw, 6) + 0, NULL) AS value
    FROM sided UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (side))))
), paired AS (
    SELECT *, if(side = 'train', value, NULL) AS known, if(side = flight_set, value, NULL) AS seen FROM single
), compared AS (
    SELECT *, seen < min(known) OVER whole OR seen > max(known) OVER whole AS is_outside,
           count(known) OVER up_to / nullif(count(known) OVER whole, 0)
               - count(seen) OVER up_to / nullif(count(seen) OVER whole, 0) AS gap
    FROM paired
    WINDOW whole AS (PARTITION BY flight_set, feature), up_to AS (PARTITION BY flight_set, feature ORDER BY value)
)
SELECT flight_set, feature, count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = flight_set) AS n_rows,
       n_train - count(known) AS train_missing, n_rows - count(seen) AS n_missing, avg(known) AS train_mean,
       avg(seen) AS set_mean, max(abs(gap)) AS ks_distance, avg(is_outside::DOUBLE) AS outside_share
FROM compared GROUP BY flight_set, feature
