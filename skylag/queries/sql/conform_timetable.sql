SELECT ingest_seq, flight.iata_number AS flight_iata, airline.name AS airline,
       departure.iata_code AS dep_airport, @time(departure.scheduled_time) AS dep_time_sched,
       @whole(departure.delay) AS dep_delay,
       arrival.iata_code AS arr_airport, @time(arrival.scheduled_time) AS arr_time_sched,
       @whole(arrival.delay) AS arr_delay
FROM timetable
WHERE dep_time_sched IS NOT NULL AND arr_time_sched IS NOT NULL
