SELECT record_id, trim(regexp_replace(title, '^[^-]*-', ''), chr(10)) AS title FROM raw WHERE contains(title, '-')
