SELECT DISTINCT source, date, start_minute, act FROM good_records WHERE act IS NOT NULL AND date >= as_of::DATE
