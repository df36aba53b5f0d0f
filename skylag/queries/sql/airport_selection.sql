-- uses: airport_catalog
SELECT * FROM airport_catalog WHERE scheduled_service = 'yes' AND type IN ('large_airport', 'medium_airport')
