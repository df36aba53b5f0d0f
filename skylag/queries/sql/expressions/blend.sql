CASE WHEN is_exact THEN earlier.$1
     WHEN earlier.$1 IS NULL THEN later.$1
     WHEN later.$1 IS NULL THEN earlier.$1
     ELSE (1 - alpha) * earlier.$1 + alpha * later.$1
END
