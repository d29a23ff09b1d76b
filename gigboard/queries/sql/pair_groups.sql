SELECT card_id, line_no, group_no, month, days, times FROM card_groups
