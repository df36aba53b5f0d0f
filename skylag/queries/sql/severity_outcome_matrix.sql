-- uses: departure_board, sold_departures
SELECT *, n_flights / sum(n_flights) OVER (PARTITION BY dep_airport, predicted_severity) AS outcome_share FROM (
    SELECT b.dep_airport, severity AS predicted_severity, @severity(dep_delay) AS actual_severity, count(*) AS n_flights
    FROM departure_board b
    JOIN sold_departures f
      ON f.flight_iata = b.flight_iata AND upper(f.dep_airport) = b.dep_airport AND f.dep_time_sched = b.dep_time_sched
    WHERE severity IS NOT NULL AND dep_delay IS NOT NULL
    GROUP BY 1, 2, 3
)
