"""Column expressions used by the cleaners and the analytics jobs."""

from tidyshop.functions.dates import DATE_SENTINELS, parse_timestamp
from tidyshop.functions.geo import haversine_km
from tidyshop.functions.text import REPAIR_RULES, repair_text, strip_all_whitespace
from tidyshop.functions.time import days_between_floor, hours_between, month_key

__all__ = [
    "DATE_SENTINELS",
    "REPAIR_RULES",
    "days_between_floor",
    "haversine_km",
    "hours_between",
    "month_key",
    "parse_timestamp",
    "repair_text",
    "strip_all_whitespace",
]
