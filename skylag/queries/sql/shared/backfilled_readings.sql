-- uses: archive_hours
SELECT * EXCLUDE (response_id, position) FROM archive_hours
WHERE weather_timestamp::DATE BETWEEN DATE '2025-01-11' AND DATE '2026-01-07'
QUALIFY row_number() OVER (PARTITION BY airport_iata, weather_timestamp ORDER BY response_id DESC, position DESC) = 1
