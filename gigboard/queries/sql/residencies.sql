SELECT source, act, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date)::INT AS n_nights,
    count(DISTINCT (date, start_minute))::INT AS n_sets
FROM (
    SELECT *, date - (dense_rank() OVER (PARTITION BY source, act ORDER BY date))::INT AS stretch
    FROM newest_records SEMI JOIN active USING (source) WHERE act IS NOT NULL
)
GROUP BY source, act, stretch
HAVING n_nights >= 3
