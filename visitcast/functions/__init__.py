"""Column functions: ``Column -> Column`` helpers used by every model."""

from visitcast.functions.columns import (
    base_time, blank_to_null, day_key, district_code, district_key, fact_key,
    hour_of_day, last_item, month_start, pad_code, parse_day, parse_tm,
    payload_items, round_whole, season, to_double, to_int, visitor_count, whole_json,
)

__all__ = [
    "base_time", "blank_to_null", "day_key", "district_code", "district_key",
    "fact_key", "hour_of_day", "last_item", "month_start", "pad_code",
    "parse_day", "parse_tm", "payload_items", "round_whole", "season",
    "to_double", "to_int", "visitor_count", "whole_json",
]
