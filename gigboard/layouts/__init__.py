"""Page layouts, which define how shows are extracted from each type of page."""

from gigboard.layouts.base import Dates, Layout, Layouts, day, event, single_show
from gigboard.layouts.calendars import (
    CALENDAR_CELLS,
    DAY_GROUPS,
    PARAGRAPH_TIMES,
    SHARED_ROOMS,
)
from gigboard.layouts.linked import LINKED_DETAILS, RANGE_CARDS
from gigboard.layouts.lists import DOTTED_DATES, PAGED_LIST, TICKET_ROWS
from gigboard.layouts.plain import JSON_FEED, TEXT_CALENDAR

BUILT_IN: Layouts = {
    "calendar_cells": CALENDAR_CELLS,
    "paged_list": PAGED_LIST,
    "text_calendar": TEXT_CALENDAR,
    "range_cards": RANGE_CARDS,
    "day_groups": DAY_GROUPS,
    "ticket_rows": TICKET_ROWS,
    "dotted_dates": DOTTED_DATES,
    "shared_rooms": SHARED_ROOMS,
    "paragraph_times": PARAGRAPH_TIMES,
    "json_feed": JSON_FEED,
    "linked_details": LINKED_DETAILS,
}

__all__ = ["BUILT_IN", "Dates", "Layout", "Layouts", "day", "event", "single_show"]
