/* Compared as text, because DuckDB can fold isnan() to false from Parquet statistics. */
CASE WHEN CAST($1 AS VARCHAR) NOT LIKE '%nan' THEN $1 END
