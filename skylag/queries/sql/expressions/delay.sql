CASE WHEN coalesce($1, '') = '' THEN 0
     WHEN try_cast($1 AS DOUBLE) = floor(try_cast($1 AS DOUBLE)) THEN try_cast(try_cast($1 AS DOUBLE) AS BIGINT)
END
