SELECT as_of, count(*) AS n_fetches, count(*) FILTER (body IS NULL) AS n_failed, count(DISTINCT feed) AS n_feeds,
    count(*) - count(DISTINCT (feed, url)) AS n_refetches, max(fetched_at) AS finished_at,
    date_diff('microsecond', as_of, finished_at) / 1e6 AS elapsed_seconds,
    first(feed ORDER BY span DESC, feed) AS slowest_feed
FROM (
    SELECT *, date_diff('microsecond', min(fetched_at) OVER crawl, max(fetched_at) OVER crawl) AS span
    FROM fetches WINDOW crawl AS (PARTITION BY as_of, feed)
)
GROUP BY as_of
