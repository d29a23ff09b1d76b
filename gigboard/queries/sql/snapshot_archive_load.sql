SELECT feed, as_of, url, snapshot_id, role, page_no, strlen(body) AS body_bytes FROM current_pages
