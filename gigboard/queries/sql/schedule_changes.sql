WITH slots AS (
    SELECT source, run_no, date, start_minute, list(DISTINCT title ORDER BY title) AS titles
    FROM ok_records GROUP BY ALL
), compared AS (
    SELECT source, run_no, date, start_minute,
        coalesce(earlier.titles, []) AS old_titles, coalesce(later.titles, []) AS new_titles
    FROM slots AS later
    FULL JOIN (SELECT * REPLACE (run_no + 1 AS run_no) FROM slots) AS earlier USING (source, run_no, date, start_minute)
)
SELECT c.source, run.as_of, date, start_minute, previous.as_of AS previous_as_of,
    CASE WHEN old_titles = [] THEN 'added' WHEN new_titles = [] THEN 'removed' ELSE 'retitled' END AS change,
    old_titles, new_titles
FROM compared AS c
JOIN ok_runs AS run ON run.source = c.source AND run.run_no = c.run_no
JOIN ok_runs AS previous ON previous.source = c.source AND previous.run_no = c.run_no - 1
WHERE old_titles <> new_titles AND date >= run.as_of::DATE
