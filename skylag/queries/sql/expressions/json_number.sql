CASE WHEN json_type($1) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST($1 AS DOUBLE) END
