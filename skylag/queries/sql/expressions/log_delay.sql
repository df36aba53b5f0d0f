CASE WHEN $1 >= 0 THEN ln(1 + $1) END
