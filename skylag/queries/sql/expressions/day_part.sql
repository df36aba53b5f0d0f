CASE WHEN hour($1) < 6 OR hour($1) > 20 THEN 'night'
     WHEN hour($1) < 10 THEN 'morning' WHEN hour($1) < 16 THEN 'midday' WHEN hour($1) < 21 THEN 'evening'
END
