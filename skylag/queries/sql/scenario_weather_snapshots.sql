-- uses: scenario_load, event_snapshots
SELECT s.*, w.* EXCLUDE (kind, ingest_seq)
FROM scenario_load s JOIN event_snapshots w ON w.kind = 'scenario' AND w.ingest_seq = s.ingest_seq
