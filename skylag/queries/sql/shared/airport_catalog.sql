SELECT upper(trim(ident)) AS icao, iso_country, iata_code, name, municipality, type, scheduled_service,
       @present(latitude_deg) AS latitude_deg, @present(longitude_deg) AS longitude_deg,
       @present(elevation_ft) AS elevation_ft
FROM airports
WHERE ident IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(trim(ident)) ORDER BY airport_id) = 1
