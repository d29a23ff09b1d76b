SELECT city, act, date, start_minute, list(DISTINCT active.venue ORDER BY active.venue) AS venues
FROM newest_records JOIN active USING (source)
WHERE act IS NOT NULL
GROUP BY ALL
HAVING len(venues) > 1
