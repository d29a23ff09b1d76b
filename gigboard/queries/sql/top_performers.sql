SELECT city, (row_number() OVER (PARTITION BY city ORDER BY n_gigs DESC, performer))::INT AS place,
    performer, n_gigs, n_sources
FROM (
    SELECT city, performer, count(DISTINCT (source, date)) AS n_gigs, count(DISTINCT source)::INT AS n_sources
    FROM good_records JOIN active USING (source) JOIN billed USING (act) GROUP BY ALL
)
QUALIFY place <= 10
