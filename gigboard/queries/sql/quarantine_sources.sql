SELECT snapshot_id, pos, source, as_of,
    CASE WHEN NOT good THEN 'bad' WHEN run_no IS NULL THEN 'discarded' ELSE 'kept' END AS verdict
FROM records LEFT JOIN ok_runs USING (source, as_of)
