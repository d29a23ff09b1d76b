SELECT 'unknown_layout' AS finding, source AS subject, NULL::TIMESTAMP AS last_run
FROM active
WHERE layout NOT IN ('calendar_cells', 'paged_list', 'text_calendar', 'range_cards', 'day_groups', 'ticket_rows',
    'dotted_dates', 'shared_rooms', 'paragraph_times', 'json_feed', 'linked_details')
UNION ALL
SELECT 'never_fetched', source, NULL FROM active WHERE feed NOT IN (SELECT feed FROM snapshots)
UNION ALL
SELECT 'ordinal_clash', source, NULL FROM active QUALIFY count(*) OVER (PARTITION BY city, ordinal) > 1
UNION ALL
SELECT 'venue_clash', source, NULL FROM active QUALIFY count(*) OVER (PARTITION BY city, venue) > 1
UNION ALL
SELECT 'unregistered_feed', feed, max(as_of) FROM snapshots ANTI JOIN sources USING (feed) GROUP BY feed
UNION ALL
SELECT 'unregistered_source', source, max(as_of) FROM listings ANTI JOIN sources USING (source) GROUP BY source
