-- uses: training_matrix
SELECT ingest_seq, label,
       (23 - list_count(list_value(*COLUMNS(* EXCLUDE (ingest_seq, dep_time_sched, label)))))::INT AS n_missing
FROM training_matrix
