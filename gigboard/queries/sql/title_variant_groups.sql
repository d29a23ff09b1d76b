-- Compares all pairs of a city. Two acts are one edit apart if their common start and end leave at most one character.
WITH RECURSIVE acts AS (
    SELECT city, act, count(DISTINCT (source, date, start_minute)) AS n_sets
    FROM good_records JOIN active USING (source) WHERE act IS NOT NULL GROUP BY ALL
), links AS (
    SELECT city, a, b
    FROM (
        SELECT city, x.act AS a, y.act AS b, greatest(length(a), length(b)) AS longer
        FROM acts AS x JOIN acts AS y USING (city)
        WHERE least(length(a), length(b)) >= 8 AND abs(length(a) - length(b)) <= 1
            AND (left(a, 3) = left(b, 3) OR right(a, 3) = right(b, 3)) AND a <> b
    ), range(longer) AS r(kept)
    WHERE left(a, kept) = left(b, kept) AND right(a, longer - kept - 1) = right(b, longer - kept - 1)
), reached(city, act, other) AS (
    SELECT city, act, act FROM acts
    UNION
    SELECT r.city, r.act, l.b FROM reached AS r JOIN links AS l ON l.city = r.city AND l.a = r.other
)
SELECT own.city, own.act, own.n_sets, first(member.act ORDER BY member.n_sets DESC, member.act) AS canonical,
    count(*) AS group_size
FROM acts AS own
JOIN reached USING (city, act)
JOIN acts AS member ON member.city = own.city AND member.act = reached.other
GROUP BY ALL
