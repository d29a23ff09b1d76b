SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) - to_minutes(back) AS window_start, role, count(*) AS n_fetches,
    count(*) FILTER (body IS NULL) AS n_failed, count(*) FILTER (archived_at > fetched_at + INTERVAL 24 HOUR) AS n_late,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM fetches, unnest([0, 10, 20]) AS b(back)
GROUP BY ALL
