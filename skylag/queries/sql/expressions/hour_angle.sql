2 * pi() * hour($1) / 24
