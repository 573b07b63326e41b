"""Tests that the date and time regexes agree with Python's calendar and datetime modules."""

import re
from calendar import isleap
from datetime import datetime
from itertools import product

from brontide.functions.patterns import FOLDER_HOUR, STAMP, TIME


def is_valid_datetime(*parts: int) -> bool:
    try:
        datetime(*parts)
    except ValueError:
        return False
    return True


def matches(pattern: str, text: str) -> bool:
    return re.fullmatch(pattern, text) is not None


def test_patterns_accept_leap_days_only_in_leap_years():
    for year in range(10_000):
        is_leap_year = year > 0 and isleap(year)
        assert matches(TIME, f"{year:04}-02-29 00:00:00") == is_leap_year
        assert matches(STAMP, f"{year:04}3660000000") == is_leap_year
        assert matches(FOLDER_HOUR, f"{year:04}/366/00") == is_leap_year


def test_time_pattern_validates_month_and_day():
    for date_parts in product((0, 2024, 2025), range(100), range(100)):
        assert matches(
            TIME, "{:04}-{:02}-{:02} 00:00:00.5".format(*date_parts)
        ) == is_valid_datetime(*date_parts)


def test_patterns_validate_day_of_year_in_non_leap_year():
    for day in range(1000):
        assert matches(STAMP, f"2025{day:03}0000000") == (1 <= day <= 365)
        assert matches(FOLDER_HOUR, f"2025/{day:03}/23") == (1 <= day <= 365)


def test_patterns_validate_hour_minute_and_second_bounds():
    for time_parts in product(range(100), (0, 59, 60), (0, 59, 60)):
        is_valid = is_valid_datetime(2025, 1, 1, *time_parts)
        assert (
            matches(TIME, "2025-01-01 {:02}:{:02}:{:02}".format(*time_parts))
            == is_valid
        )
        assert matches(STAMP, "2025001{:02}{:02}{:02}9".format(*time_parts)) == is_valid
