SELECT card_id, line_no, group_no, times FROM card_groups
