-- uses: track_dataset
SELECT ingest_seq, flight_time_diff_sec, COLUMNS('^wx_.*')::DOUBLE FROM track_dataset
