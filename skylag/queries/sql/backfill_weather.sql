-- uses: backfilled_readings, readings
SELECT batch.*, CASE WHEN readings.airport_iata IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM backfilled_readings batch LEFT JOIN readings USING (airport_iata, weather_timestamp)
UNION ALL
SELECT *, 'kept' FROM readings ANTI JOIN backfilled_readings USING (airport_iata, weather_timestamp)
