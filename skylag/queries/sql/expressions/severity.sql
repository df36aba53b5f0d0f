CASE WHEN $1 >= 15 THEN 'red' WHEN $1 >= 5 THEN 'amber' WHEN $1 < 5 THEN 'green' END
