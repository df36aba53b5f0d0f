-- uses: clean_weather
SELECT * EXCLUDE (ingest_seq) FROM (SELECT * FROM clean_weather WHERE COLUMNS(*) IS NOT NULL)
WHERE airport_iata = 'qxd'
QUALIFY row_number() OVER (PARTITION BY weather_timestamp ORDER BY ingest_seq) = 1
