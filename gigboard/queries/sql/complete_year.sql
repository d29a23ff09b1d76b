SELECT record_id, try(make_date(year(as_of), month, day)) AS date
FROM raw JOIN raw_dates USING (record_id)
WHERE year IS NULL
