WITH RECURSIVE shows AS (
    SELECT city, date, night_time, source, start_minute, title FROM newest_records JOIN active USING (source)
), stops AS (
    (SELECT *, 1 AS stop_no FROM shows
     QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY night_time, source, title) = 1)
    UNION ALL
    (SELECT s.*, stop_no + 1
     FROM stops JOIN shows AS s ON s.city = stops.city AND s.date = stops.date
         AND s.source <> stops.source AND s.night_time >= stops.night_time + 90
     QUALIFY row_number() OVER (PARTITION BY s.city, s.date ORDER BY s.night_time, s.source, s.title) = 1)
)
SELECT city, date, stop_no, source, start_minute, title FROM stops
