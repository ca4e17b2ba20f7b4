"""Parsing of text fields exported by the sensors' CSV files.

All parsing is done with regular expressions and ``try_`` constructors, so bad
text becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date with optional seconds: 1/2/2026 3:04, 01/02/2026 03:04:05.
DAYFIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$"
# Plain decimal number with optional sign and exponent: -2, 21.5, .5, 1e1.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# One field with the comma before it: quoted up to the next comma, or plain text, where a stray quote is text.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'

BOM = "\ufeff"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters trimmed from both ends of a field.
WHITESPACE = " \t\r\n\f\v"


def strip_ws(c) -> Column:
    """Trim leading and trailing whitespace, not only spaces."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_dayfirst(c) -> Column:
    """``d/M/yyyy H:mm[:ss]`` to timestamp_ntz; anything else, or an impossible date, is null.

    One pattern match validates the shape; the parts then come from a plain
    split, so each field is scanned by a regular expression only once.
    """
    s = strip_ws(c)
    parts = F.split(s, "[/ :]")

    def part(i):
        return F.element_at(parts, i).try_cast("int")

    sec = F.coalesce(F.try_element_at(parts, F.lit(6)).try_cast("int"), F.lit(0))
    ts = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), sec)
    return F.when(s.rlike(DAYFIRST_PATTERN) & (part(4) < 24) & (part(5) < 60) & (sec < 60), ts)


def parse_number(c) -> Column:
    """Trimmed decimal text to double; NaN, inf, ``21,5``, ``21.5d`` and blanks give null."""
    s = strip_ws(c)
    v = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def strip_line(c) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def header_names(c) -> Column:
    """Header line to its column names: one leading BOM and a trailing CR removed, split on commas."""
    s = F.regexp_replace(strip_line(c), "^" + BOM, "")
    return F.split(s, ",", -1)


def unquote(c) -> Column:
    """A field wrapped in double quotes loses them, and doubled quotes inside become one."""
    f = _col(c)
    inner = F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"')
    return F.when(f.rlike(r'^"(.*)"$'), inner).otherwise(f)


def split_csv_line(c) -> Column:
    """Split a data line into fields, honouring double-quote quoting.

    Lines without a quote, nearly all of them, take a plain split on commas.
    """
    line = _col(c)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), F.lit(1))
    quoted = F.transform(fields, unquote)
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ",", -1))
