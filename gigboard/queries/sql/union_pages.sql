SELECT snapshot_id, feed, as_of, url, page_no
FROM current_pages
WHERE role = 'listing' AND page_no BETWEEN 1 AND 3 AND feed IN (SELECT feed FROM sources WHERE layout = 'paged_list')
