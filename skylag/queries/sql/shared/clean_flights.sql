SELECT * REPLACE (
    upper(trim(flight_iata)) AS flight_iata,
    lower(trim(dep_airport)) AS dep_airport,
    lower(trim(arr_airport)) AS arr_airport)
FROM flights
