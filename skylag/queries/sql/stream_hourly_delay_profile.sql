-- uses: hourly_delay_profile
SELECT dep_airport, dep_hour, n_flights, mean_delay, std_delay FROM hourly_delay_profile
