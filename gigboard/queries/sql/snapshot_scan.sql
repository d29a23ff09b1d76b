SELECT snapshot_id, feed, url, role, page_no, as_of, body
FROM current_pages
WHERE as_of = (SELECT max(as_of) FROM snapshots) AND feed IN (SELECT feed FROM active)
