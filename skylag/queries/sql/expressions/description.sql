CASE $1
    WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mainly clear' WHEN 2 THEN 'Partly cloudy' WHEN 3 THEN 'Overcast'
    WHEN 45 THEN 'Fog' WHEN 48 THEN 'Rime fog'
    WHEN 51 THEN 'Light drizzle' WHEN 53 THEN 'Moderate drizzle' WHEN 55 THEN 'Dense drizzle'
    WHEN 56 THEN 'Freezing drizzle' WHEN 57 THEN 'Freezing drizzle'
    WHEN 61 THEN 'Slight rain' WHEN 63 THEN 'Moderate rain' WHEN 65 THEN 'Heavy rain'
    WHEN 66 THEN 'Freezing rain' WHEN 67 THEN 'Freezing rain'
    WHEN 71 THEN 'Slight snow' WHEN 73 THEN 'Moderate snow' WHEN 75 THEN 'Heavy snow'
    WHEN 80 THEN 'Slight rain showers' WHEN 81 THEN 'Moderate rain showers' WHEN 82 THEN 'Violent rain showers'
    WHEN 95 THEN 'Thunderstorm' WHEN 96 THEN 'Thunderstorm w/ hail' WHEN 99 THEN 'Severe thunderstorm'
    ELSE 'Unknown'
END
