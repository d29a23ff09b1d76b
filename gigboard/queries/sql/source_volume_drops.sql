SELECT *, coalesce(n_rows < baseline / 2, false) AS dropped
FROM (
    SELECT *, CASE WHEN count(*) OVER recent >= 3 THEN median(n_rows) OVER recent END AS baseline
    FROM (SELECT source, as_of, count(*) AS n_rows FROM ok_records GROUP BY ALL)
    WINDOW recent AS (PARTITION BY source ORDER BY as_of ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
