SELECT card_id, line_no, group_no, own_times AS times FROM card_ranges
