SELECT *, strftime(weather_timestamp, '%Y-%m') AS month FROM weather
