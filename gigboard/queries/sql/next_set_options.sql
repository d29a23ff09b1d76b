WITH shows AS (
    SELECT DISTINCT city, source, date, start_minute, night_time, title FROM newest_records JOIN active USING (source)
)
SELECT here.source, here.date, here.start_minute, count(later.title) AS n_options,
    count(DISTINCT later.source)::INT AS n_clubs,
    first(later.source ORDER BY later.night_time, later.source, later.title) AS next_source,
    first(later.start_minute ORDER BY later.night_time, later.source, later.title) AS next_minute,
    first(later.title ORDER BY later.night_time, later.source, later.title) AS next_title
FROM (SELECT DISTINCT * EXCLUDE (title) FROM shows) AS here
LEFT JOIN shows AS later ON later.city = here.city AND later.date = here.date AND later.source <> here.source
    AND later.night_time - here.night_time BETWEEN 60 AND 180
GROUP BY ALL
