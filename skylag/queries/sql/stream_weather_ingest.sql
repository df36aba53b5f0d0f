-- uses: first_archive_hours, readings
SELECT * FROM first_archive_hours ANTI JOIN readings USING (airport_iata, weather_timestamp)
