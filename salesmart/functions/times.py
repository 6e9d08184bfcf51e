"""Invoice time parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the export's local times: one or two digits for month, day and
# hour, four for the year, two for minutes.  Anything else yields NULL.
INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"
# The parser alone would also accept more digits and a signed year.
INVOICE_TIME_LAYOUT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"

# English weekday names, Sunday first, as Spark numbers them (1..7).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_invoice_time(text="InvoiceDate", fmt: str = INVOICE_TIME_FORMAT) -> Column:
    """Parse the export's time text; unparseable text (seconds, other layouts,
    surrounding spaces, impossible dates) becomes NULL instead of failing."""
    parsed = F.try_to_timestamp(_col(text), F.lit(fmt))
    return F.when(_col(text).rlike(INVOICE_TIME_LAYOUT), parsed) if fmt == INVOICE_TIME_FORMAT else parsed


def weekday_name(day_of_week) -> Column:
    """English name of a Spark weekday number (1 = Sunday)."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.get(names, _col(day_of_week) - 1)


def weekend_flag(day_of_week) -> Column:
    """1 on Saturday and Sunday, else 0 (also when the day is NULL)."""
    return F.when(_col(day_of_week).isin(1, 7), 1).otherwise(0)


def calendar_columns(ts) -> dict[str, Column]:
    """Year, month, quarter, weekday number and name, hour and weekend flag of
    a timestamp; all NULL (weekend 0) when it is NULL."""
    t = _col(ts)
    dow = F.dayofweek(t)
    return {
        "Year": F.year(t),
        "Month": F.month(t),
        "Quarter": F.quarter(t),
        "DayOfWeek": dow,
        "Hour": F.hour(t),
        "DayName": weekday_name(dow),
        "IsWeekend": weekend_flag(dow),
    }


def month_index(year, month) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return _col(year) * 12 + _col(month) - 1


def year_month_label(year, month) -> Column:
    """``YYYY-MM``; NULL when either part is NULL."""
    return F.concat(F.lpad(_col(year).cast("string"), 4, "0"), F.lit("-"), F.lpad(_col(month).cast("string"), 2, "0"))
