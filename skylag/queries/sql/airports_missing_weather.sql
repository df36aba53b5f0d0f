SELECT lower(trim(dep_airport)) AS airport_iata FROM flights WHERE dep_airport IS NOT NULL
EXCEPT
SELECT lower(trim(airport_iata)) FROM weather
