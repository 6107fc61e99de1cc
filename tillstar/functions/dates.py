"""SQL date expressions. They operate on dates, so results are independent of the session time zone."""


def day_of(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def month_of(timestamp: str) -> str:
    """Truncate to the first day of the month. Group by this before formatting, as grouping by strings is slower."""
    return f"trunc({day_of(timestamp)}, 'month')"


def year_month(timestamp: str) -> str:
    """Format the month as a ``yyyy-MM`` string."""
    return f"left(CAST({day_of(timestamp)} AS STRING), 7)"


def month_key(timestamp: str) -> str:
    """Return the month as a ``yyyyMM`` integer."""
    return f"(year({timestamp}) * 100 + month({timestamp}))"


def date_key(timestamp: str) -> str:
    """Return the date as a ``yyyyMMdd`` integer."""
    return f"({month_key(timestamp)} * 100 + day({timestamp}))"


def iso_weekday(timestamp: str) -> str:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({timestamp}) + 1)"


def calendar_months_between(start: str, end: str) -> str:
    """Return the difference in calendar months. For example, 31 January to 1 February is one month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"
