-- uses: chronological_split, physical_flights
SELECT ingest_seq, dep_airport, ln(1 + @clipped(dep_delay)) AS label, NOT is_train_80 AS is_test
FROM chronological_split JOIN physical_flights USING (ingest_seq)
