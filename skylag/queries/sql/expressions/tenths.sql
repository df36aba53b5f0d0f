coalesce(printf('%.1f', floor($1 * 10 + 0.5) / 10), 'n/a')
