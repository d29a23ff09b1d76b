SELECT record_id, try(make_date(coalesce(year, year(as_of)), month, day)) AS date,
    CASE WHEN date IS NOT NULL THEN year IS NOT NULL END AS has_year
FROM raw LEFT JOIN raw_dates USING (record_id)
