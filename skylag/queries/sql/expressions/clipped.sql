least(greatest(coalesce($1, 0), 0), 180)
