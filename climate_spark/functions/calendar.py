"""Calendar keys and labels for zoneless wall-clock readings.

Every function here is built from field extraction (``year``, ``hour``...),
``trunc`` and ``format_string``, which never consult the session time zone.
``date_format`` and ``date_trunc`` do, and would move readings near a daylight
saving change, so they are not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names used in labels, January first.
MONTHS_ES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]
# Short Spanish month names used by the room comparison, January first.
MONTHS_ES_SHORT = [
    "Ene", "Feb", "Mar", "Abr", "May", "Jun",
    "Jul", "Ago", "Sep", "Oct", "Nov", "Dic",
]

# En dash (U+2013) between the two dates of a week label.
WEEK_LABEL_SEPARATOR = " – "

GRAINS = ("day", "week", "month", "year")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts) -> Column:
    """Calendar date of a timestamp."""
    return _col(ts).cast("date")


def hour_start(ts) -> Column:
    """Start of the clock hour ``[h, h+1)`` holding ``ts``, as timestamp_ntz."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def week_start(day) -> Column:
    """Monday of the Monday-to-Sunday week holding ``day``."""
    return F.trunc(_col(day), "week")


def week_end(day) -> Column:
    """Sunday of the week holding ``day``."""
    return F.date_add(week_start(day), 6)


def month_start(day) -> Column:
    """First day of the month holding ``day``."""
    return F.trunc(_col(day), "month")


def year_start(day) -> Column:
    return F.trunc(_col(day), "year")


def fmt_dmy(day) -> Column:
    """``dd/MM/yyyy``."""
    d = _col(day)
    return F.format_string("%02d/%02d/%04d", F.dayofmonth(d), F.month(d), F.year(d))


def fmt_dm(day) -> Column:
    """``dd/MM``."""
    d = _col(day)
    return F.format_string("%02d/%02d", F.dayofmonth(d), F.month(d))


def fmt_iso_date(day) -> Column:
    """``yyyy-MM-dd``."""
    d = _col(day)
    return F.format_string("%04d-%02d-%02d", F.year(d), F.month(d), F.dayofmonth(d))


def fmt_year_month(day) -> Column:
    """``yyyy-MM``."""
    d = _col(day)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def fmt_hm(ts) -> Column:
    """``HH:mm`` of a timestamp."""
    t = _col(ts)
    return F.format_string("%02d:%02d", F.hour(t), F.minute(t))


def fmt_iso_minute(ts) -> Column:
    """``yyyy-MM-ddTHH:mm`` of a timestamp."""
    t = _col(ts)
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t)
    )


def fmt_hour_label(hour) -> Column:
    """``HH:00`` for an hour of day."""
    return F.format_string("%02d:00", _col(hour))


def hour_labels() -> Column:
    """The 24 labels ``00:00`` ... ``23:00`` as an array."""
    return F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.format_string("%02d:00", h))


def month_name(month, short: bool = False) -> Column:
    """Spanish month name for a month number 1-12, independent of locale."""
    names = MONTHS_ES_SHORT if short else MONTHS_ES
    return F.element_at(F.array(*[F.lit(n) for n in names]), _col(month).cast("int"))


def month_label(day) -> Column:
    """``Enero 2026``: full Spanish month name, a space and the year."""
    d = _col(day)
    return F.concat_ws(" ", month_name(F.month(d)), F.format_string("%04d", F.year(d)))


def week_label(start, end) -> Column:
    """``dd/MM/yyyy – dd/MM/yyyy`` with an en dash."""
    return F.concat(fmt_dmy(start), F.lit(WEEK_LABEL_SEPARATOR), fmt_dmy(end))


def bucket_start(day, grain: str) -> Column:
    """First day of the calendar bucket of ``grain`` holding ``day``."""
    d = _col(day)
    if grain == "day":
        return d
    if grain == "week":
        return week_start(d)
    if grain == "month":
        return month_start(d)
    if grain == "year":
        return year_start(d)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def bucket_key(start, grain: str) -> Column:
    """Sortable key of a bucket from its first day: ``2026-03-14``, ``2026-03``, ``2026``."""
    s = _col(start)
    if grain in ("day", "week"):
        return fmt_iso_date(s)
    if grain == "month":
        return fmt_year_month(s)
    if grain == "year":
        return F.format_string("%04d", F.year(s))
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def bucket_label(start, grain: str) -> Column:
    """Display label of a bucket: ``14/03``, ``Mar 2026`` or ``2026``; no year for days and weeks."""
    s = _col(start)
    if grain in ("day", "week"):
        return fmt_dm(s)
    if grain == "month":
        return F.concat_ws(" ", month_name(F.month(s), short=True), F.format_string("%04d", F.year(s)))
    if grain == "year":
        return F.format_string("%04d", F.year(s))
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def calendar_keys(df, ts: str = "ts"):
    """Add ``day``, ``hour_ts``, ``hour``, ``month`` and ``month_start`` columns."""
    t = F.col(ts)
    return df.select(
        "*",
        day_of(t).alias("day"),
        hour_start(t).alias("hour_ts"),
        F.hour(t).alias("hour"),
        F.month(t).alias("month"),
        month_start(day_of(t)).alias("month_start"),
    )
