-- Terms that the other files use. [\s\v\x85\p{Z}] is Unicode white space.
WITH active AS (
    SELECT * FROM sources WHERE enabled
), fetches AS (
    SELECT DISTINCT * FROM snapshots
), current_pages AS (
    SELECT * FROM fetches QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY feed, as_of, url)
), assessed AS (
    SELECT *,
        error IS NULL AND date IS NOT NULL AND start_minute IS NOT NULL
            AND start_time IS NOT NULL AND title IS NOT NULL AS good,
        date::TIMESTAMP >= as_of - INTERVAL 24 HOUR AS upcoming,
        (start_minute + 1080) % 1440 AS night_time,
        trim(regexp_replace(lower(title), '[\s\v\x85\p{Z}]+', ' ', 'g'), ' ') AS folded,
        CASE WHEN folded NOT IN ('', 'tba', 'n/a', 'open stage', 'house band', 'private hire', 'student night')
            THEN folded END AS act
    FROM listings
), records AS (
    SELECT DISTINCT * FROM assessed
), good_records AS (
    SELECT * FROM records WHERE good
), ok_runs AS (
    SELECT source, as_of, row_number() OVER (PARTITION BY source ORDER BY as_of) AS run_no
    FROM records GROUP BY source, as_of HAVING bool_and(good)
), ok_records AS (
    SELECT * FROM records JOIN ok_runs USING (source, as_of)
), newest_records AS (
    SELECT * FROM ok_records QUALIFY as_of = max(as_of) OVER (PARTITION BY source)
), billed AS (
    SELECT DISTINCT act, array_to_string(name, ' ') AS performer
    FROM (
        SELECT act, list_filter(string_split(piece, ' '), lambda word: word <> '') AS words,
            CASE WHEN words[-1] IN ('duo', 'trio', 'quartet', 'quintet', 'sextet', 'band', 'orchestra')
                THEN words[:-2] ELSE words END AS name
        FROM (SELECT DISTINCT act, unnest(regexp_split_to_array(act, ', | & | and | with | feat\. ')) AS piece
              FROM good_records)
    )
    WHERE len(name) = 2
), clock_times AS (
    -- Every valid spelling of a time, in lower case with white space collapsed.
    SELECT DISTINCT hour_text || minute_text || gap || half || suffix AS spelling,
        (hour % 12 * 60 + minute + CASE half WHEN 'p' THEN 720 ELSE 0 END)::INT AS start_minute,
        printf('%02d:%02d %sM', hour, minute, upper(half)) AS start_time
    FROM range(1, 13) AS h(hour), range(60) AS m(minute),
        unnest([hour::TEXT, printf('%02d', hour)]) AS ht(hour_text),
        unnest([printf(':%02d', minute), CASE WHEN minute = 0 THEN '' END]) AS mt(minute_text),
        unnest(['', ' ']) AS g(gap), unnest(['a', 'p']) AS ap(half), unnest(['', 'm']) AS s(suffix)
    WHERE minute_text IS NOT NULL
), month_names AS (
    SELECT lower(left(monthname(make_date(2000, month, 1)), letters)) AS name, month::INT AS month
    FROM range(1, 13) AS m(month), unnest([3, 9]) AS l(letters)
    UNION SELECT 'sept', 9
), raw AS (
    SELECT DISTINCT *, regexp_extract_all(lower(time_text), '\d+(:\d\d)?[\s\v\x85\p{Z}]*[ap]m') AS loose_tokens
    FROM raw_shows
), raw_dates AS (
    -- The year, month and day that each raw record writes, if it has a known spelling.
    SELECT record_id, try_cast(parts[1] AS INT) AS year, coalesce(named.month, try_cast(parts[2] AS INT)) AS month,
        parts[3]::INT AS day
    FROM (
        SELECT record_id,
            regexp_replace(trim(regexp_replace(lower(date_text), '[\s\v\x85\p{Z},]+', ' ', 'g'), ' '),
                '^(mon(day)?|tue(sday)?|wed(nesday)?|thu(rsday)?|fri(day)?|sat(urday)?|sun(day)?) ', '') AS text,
            regexp_extract_all(text, '[a-z]+|\d+') AS words,
            CASE WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN words
                WHEN regexp_full_match(text, '\d\d?/\d\d?(/\d{4})?|\d\d?\.\d\d?|[a-z]+\.? \d\d?( \d{4})?')
                    THEN [words[3], words[1], words[2]] END AS parts
        FROM raw
    ) LEFT JOIN month_names AS named ON named.name = parts[2]
    WHERE coalesce(named.month, try_cast(parts[2] AS INT)) BETWEEN 1 AND 12
), raw_paragraphs AS (
    SELECT record_id, (number - 1)::INT AS pos, paragraph,
        regexp_extract_all(lower(paragraph), '\d+:\d\d[\s\v\x85\p{Z}][ap]m') AS colon_tokens,
        regexp_extract_all(lower(paragraph), '\d+(:\d\d)?[\s\v\x85\p{Z}]*[ap]m') AS loose_tokens
    FROM raw, unnest(paragraphs) WITH ORDINALITY AS p(paragraph, number)
    WHERE paragraph IS NOT NULL
), cards AS (
    SELECT DISTINCT * FROM raw_cards
), card_ranges AS (
    SELECT card_id, line_no, (number - 1)::INT AS group_no, month(strptime(left(written, 3), '%b'))::INT AS month,
        regexp_extract(written, '\d+')::INT AS first_day, regexp_extract(written, '\d+$')::INT AS last_day,
        range(first_day, last_day + 1)::INT[] AS days,
        regexp_extract_all(CASE WHEN number = 1 THEN pieces[1] || ' ' ELSE '' END || pieces[number + 1],
            '\d+(:\d\d)?[ap]m') AS own_times
    FROM (
        SELECT card_id, (line_number - 1)::INT AS line_no,
            '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d\d?([–-]\d\d?)?' AS pattern,
            regexp_extract_all(line, pattern) AS found, regexp_split_to_array(line, pattern) AS pieces
        FROM cards, unnest(date_lines) WITH ORDINALITY AS l(line, line_number)
    ), unnest(found) WITH ORDINALITY AS f(written, number)
), card_groups AS (
    SELECT *, CASE WHEN bool_or(len(own_times) = 0) OVER line THEN arg_max(own_times, group_no) OVER line
        ELSE own_times END AS times
    FROM card_ranges WINDOW line AS (PARTITION BY card_id, line_no)
), calendar_lines AS (
    SELECT snapshot_id, pos, line, kind,
        last_value(CASE kind WHEN 'header' THEN right(text, 4)::INT END IGNORE NULLS) OVER above AS year,
        last_value(CASE kind WHEN 'header' THEN month(strptime(left(text, 3), '%b'))::INT END IGNORE NULLS)
            OVER above AS month,
        last_value(CASE kind WHEN 'day' THEN text::INT END IGNORE NULLS) OVER above AS day
    FROM (
        SELECT snapshot_id, (number - 1)::INT AS pos, line,
            regexp_replace(line, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS text,
            CASE WHEN regexp_full_match(text, '(January|February|March|April|May|June|July|August|September'
                    || '|October|November|December).\d{4}') THEN 'header'
                WHEN regexp_full_match(text, '\d\d?') THEN 'day'
                WHEN regexp_matches(lower(line), '\d[ap]') THEN 'event' ELSE 'other' END AS kind
        FROM current_pages, unnest(string_split(body, chr(10))) WITH ORDINALITY AS l(line, number)
        WHERE role = 'listing' AND feed IN (SELECT feed FROM sources WHERE layout = 'text_calendar')
    )
    WINDOW above AS (PARTITION BY snapshot_id ORDER BY pos)
), feed_events AS (
    SELECT snapshot_id, (number - 1)::INT AS pos, event ->> 'name' AS name, event ->> 'start_at' AS start_at,
        (event ->> 'sold_out')::BOOLEAN AS sold_out,
        CASE WHEN regexp_matches(start_at, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN date_trunc('minute', try_strptime(left(start_at, 19), '%Y-%m-%dT%H:%M:%S')) END AS wall_clock
    FROM current_pages,
        unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$.events[*]') END)
            WITH ORDINALITY AS e(event, number)
    WHERE role = 'listing' AND feed IN (SELECT feed FROM sources WHERE layout = 'json_feed')
), pivoted AS (
    SELECT city, as_of, date, start_time, list(cell ORDER BY ordinal, source) AS cells, count(cell)::INT AS n_venues
    FROM (SELECT DISTINCT city, as_of, date, start_time FROM good_records JOIN active USING (source) WHERE upcoming)
    JOIN active USING (city)
    LEFT JOIN (
        SELECT source, as_of, date, start_time, string_agg(DISTINCT title, ' / ' ORDER BY title) AS cell
        FROM good_records GROUP BY ALL
    ) USING (source, as_of, date, start_time)
    GROUP BY ALL
)
