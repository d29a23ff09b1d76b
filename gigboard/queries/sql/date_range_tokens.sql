SELECT card_id, line_no, group_no, month, first_day, last_day FROM card_ranges
