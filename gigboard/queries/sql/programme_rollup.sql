SELECT city, weekday, hour, count(*) AS n_shows, count(DISTINCT source) AS n_sources, count(DISTINCT date) AS n_dates
FROM (
    SELECT DISTINCT city, source, date, start_minute, title, isodow(date)::INT AS weekday, start_minute // 60 AS hour
    FROM good_records JOIN active USING (source)
)
GROUP BY CUBE (city, weekday, hour)
HAVING n_shows > 0
