"""Regular expressions that match only valid dates and times.

Matching strings are safe to cast, and strings can be validated without being parsed.
"""

_YEAR = "(?!0000)[0-9]{4}"
_MULTIPLE_OF_4 = "(?:[02468][048]|[13579][26])"
_LEAP_YEAR = f"(?:[0-9][0-9](?!00){_MULTIPLE_OF_4}|(?!00){_MULTIPLE_OF_4}00)"

# Valid days in a non-leap year, as MM-dd and as day of year.
_MONTH_AND_DAY = (
    "(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
)
_DAY_OF_YEAR = "(?!000)(?:[0-2][0-9][0-9]|3[0-5][0-9]|36[0-5])"

_HOUR = "(?:[01][0-9]|2[0-3])"
_BELOW_60 = "[0-5][0-9]"

# yyyy-MM-dd HH:mm:ss, with up to six fractional digits.
TIME = (
    f"(?:{_YEAR}-{_MONTH_AND_DAY}|{_LEAP_YEAR}-02-29) "
    rf"{_HOUR}:{_BELOW_60}:{_BELOW_60}(?:\.[0-9]{{1,6}})?"
)

# Year, day of year, hour, minute, second and tenths, as 14 digits.
STAMP = f"(?:{_YEAR}{_DAY_OF_YEAR}|{_LEAP_YEAR}366){_HOUR}{_BELOW_60}{_BELOW_60}[0-9]"

# yyyy/DDD/HH
FOLDER_HOUR = f"(?:{_YEAR}/{_DAY_OF_YEAR}|{_LEAP_YEAR}/366)/{_HOUR}"

NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
