"""Date parsing and calendar expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted ship-date layouts, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")
WINTER_MONTHS = (11, 12, 1, 2)
HOLIDAY_MONTHS = (4, 7, 12)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Trimmed text to a date; text that is no real date in any layout gives null."""
    trimmed = F.trim(_col(text))
    return F.coalesce(*[F.try_to_date(trimmed, fmt) for fmt in formats])


def week_start(d: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week holding ``d``, as a date."""
    return F.trunc(_col(d), "week")


def calendar_parts(df: DataFrame, date_col: str, prefix: str = "") -> DataFrame:
    """Calendar year, month, quarter and ISO-8601 week number of ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({
        f"{prefix}year": F.year(d),
        f"{prefix}month": F.month(d),
        f"{prefix}quarter": F.quarter(d),
        f"{prefix}iso_week": F.weekofyear(d),
    })


def season_flags(month: Column | str) -> dict[str, Column]:
    """0/1 winter (Nov-Feb) and holiday-month (Apr, Jul, Dec) flags."""
    m = _col(month)
    return {
        "is_winter": m.isin(*WINTER_MONTHS).cast("int"),
        "is_holiday": m.isin(*HOLIDAY_MONTHS).cast("int"),
    }


def cyclical(value: Column | str, period: float, name: str) -> dict[str, Column]:
    """Sine and cosine of 2*pi*value/period; with period 52, week 53 meets week 1."""
    angle = F.lit(2.0 * math.pi) * _col(value).cast("double") / F.lit(float(period))
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def week_fraction(d: Column | str) -> Column:
    """Elapsed fraction of the ISO week: Monday 0, Sunday 6/7."""
    iso_weekday = F.weekday(_col(d))  # Monday = 0
    return iso_weekday.cast("double") / F.lit(7.0)


def year_fraction(d: Column | str) -> Column:
    """Elapsed fraction of the calendar year: (day of year - 1) / days in year."""
    d = _col(d)
    days = F.datediff(F.make_date(F.year(d) + 1, F.lit(1), F.lit(1)),
                      F.make_date(F.year(d), F.lit(1), F.lit(1)))
    return (F.dayofyear(d) - 1).cast("double") / days.cast("double")


def weeks_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole weeks from ``earlier`` to ``later`` (both Mondays)."""
    return (F.datediff(_col(later), _col(earlier)) / 7).cast("long")
