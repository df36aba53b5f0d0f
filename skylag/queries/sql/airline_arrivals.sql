-- uses: response_objects
SELECT response_id, position, upper(trim(airport_iata)) AS airport_iata, date_from,
       coalesce(sent.flight.iataNumber, 'N/A') AS flight_number, coalesce(sent.status, 'N/A') AS status,
       coalesce(sent.arrival.scheduledTime, 'N/A') AS scheduled_arrival
FROM response_objects
WHERE direction = 'arrival' AND lower(trim(sent.airline.iataCode)) = 'q3'
