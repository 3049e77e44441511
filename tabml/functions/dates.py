"""Calendar features. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, floor, month, timestamp_add, when

from tabml.functions.text import is_full_match

# Day names as they appear in the incident files.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKEND = ("Saturday", "Sunday")
SLOT_HOURS = 3

_DATE_TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def parse_date_time(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` timestamp. Other formats and invalid dates yield null."""
    return when(is_full_match(text, _DATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract day (1 to 31), month (0 to 11), hour and `quarter` (three-hour window of the day, 0 to 7) as doubles."""
    parts = {
        "day_of_month": dayofmonth(timestamp),
        "month": month(timestamp) - 1,
        "hr": F.hour(timestamp),
        "quarter": floor(F.hour(timestamp) / SLOT_HOURS),
    }
    return {name: part.cast("double") for name, part in parts.items()}


def slot_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of its three-hour window."""
    hour = F.hour(timestamp)
    return timestamp_add(
        "HOUR", hour - hour % SLOT_HOURS, timestamp.cast("date").cast("timestamp_ntz")
    )


def weekend_flag(weekday: Column) -> Column:
    """Return 1.0 for an exact match on `Saturday` or `Sunday`, and 0.0 for anything else, including null."""
    return when(weekday.isin(*WEEKEND), 1.0).otherwise(0.0)
