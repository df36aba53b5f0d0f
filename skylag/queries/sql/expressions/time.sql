CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d[Tt ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?')
     THEN try_cast(upper(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '')) AS TIMESTAMP)
          - to_minutes(CASE WHEN regexp_matches($1, '[+-]\d\d:\d\d$')
                            THEN (CASE WHEN $1[-6] = '-' THEN -1 ELSE 1 END) * (60 * $1[-5:-4]::INT + $1[-2:]::INT)
                            ELSE 0 END)
END
