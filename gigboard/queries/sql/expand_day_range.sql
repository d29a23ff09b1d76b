SELECT card_id, line_no, group_no, month, days FROM card_ranges
