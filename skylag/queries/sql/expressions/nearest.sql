CASE WHEN is_exact THEN earlier.$1
     WHEN earlier.$1 IS NULL THEN later.$1
     WHEN later.$1 IS NULL OR alpha < 0.5 THEN earlier.$1
     ELSE later.$1
END
