-- uses: track_dataset
SELECT feature, n_rows, n_values, n_values > 0 AS usable
FROM (SELECT count(*) AS n_rows, count(COLUMNS('^wx_')) FROM track_dataset WHERE flight_time_diff_sec IS NOT NULL)
UNPIVOT (n_values FOR feature IN (COLUMNS('^wx_')))
