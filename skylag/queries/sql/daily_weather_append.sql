-- uses: stream_weather_ingest
SELECT * EXCLUDE (response_id) FROM stream_weather_ingest WHERE weather_timestamp::DATE = DATE '2026-01-07'
