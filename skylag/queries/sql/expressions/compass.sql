coalesce(['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][1 + (floor(($1 + 22.5) / 45)::BIGINT % 8 + 8) % 8], '?')
