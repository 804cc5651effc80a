"""Parsers for the text formats of the raw feeds.

Each parser takes an already cleaned column (see :func:`roastline.functions.clean`)
and returns NULL for text that fails its format, instead of failing the job.

Formats handled:

* date ``yyyy / mm / dd`` (blanks anywhere ignored) with an optional 12-hour
  time ``h:mi:ss AM`` or ``hh:mi:ss pm``; a missing time is midnight;
* price or cost: a number with up to two decimals, optionally followed by a
  blank and any text (``12.50 EUR``);
* plain integers (stocks, scores, likes, mobiles, card numbers);
* quantity: any number, rounded half up to an integer;
* card expiry ``mm/yy``, read as the first day of that month of year 20yy;
* packaging ``type amount unit``, where the unit is all text after the second blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENT_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}T(0?[1-9]|1[0-2]):[0-5][0-9]:([0-5][0-9]|60)[AP]M$"
PRICE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
EXPIRY_PATTERN = r"^([0-9]{2})/([0-9]{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _moment(text: Column) -> Column:
    """The value of ``yyyy/m/dTh:mi:ssAM`` text: read as it stands, then moved by the half day that ``AM`` or ``PM`` tells."""
    leap = text.contains(":60")  # the 60th second is the first of the next minute
    upto = F.substring_index(text, "M", 1)
    plain = F.replace(F.left(upto, F.length(upto) - 1), F.lit("/"), F.lit("-"))
    read = F.when(text.rlike(MOMENT_PATTERN), F.when(leap, F.regexp_replace(plain, "60$", "59")).otherwise(plain)).try_cast("timestamp_ntz")
    half_day, second = F.expr("interval 12 hours"), F.expr("interval 1 second")
    is_pm, at_twelve = text.endswith("PM"), text.contains("T12:")
    moved = F.when(is_pm == at_twelve, read).when(is_pm, read + half_day).otherwise(read - half_day)
    return F.when(leap, moved + second).otherwise(moved)


def timestamp_from_text(date_col: str | Column, time_col: str | Column | None = None) -> Column:
    """Combine a date text and an optional 12-hour time text into a ``timestamp_ntz``.

    No session time zone is involved, and impossible dates give NULL. A missing
    time means midnight. The joined text is the element of an array, so it is
    built once, however often the parser reads it.
    """
    midnight = F.lit("12:00:00AM")
    time = midnight if time_col is None else F.coalesce(_col(time_col), midnight)
    text = F.upper(F.replace(F.concat(_col(date_col), F.lit("T"), time), F.lit(" "), F.lit("")))
    return F.transform(F.array(text), _moment)[0]


def price(col: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """The number before the first blank (or the whole text) as a decimal."""
    head = F.substring_index(_col(col), " ", 1)
    return F.when(head.rlike(PRICE_PATTERN), head.try_cast(f"decimal({precision},{scale})"))


def plain_int(col: str | Column, to: str = "int") -> Column:
    """A plain integer (optional sign, digits only); anything else is NULL."""
    c = _col(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(to))


def rounded_int(col: str | Column) -> Column:
    """Any number, rounded half up to an integer (``1.5`` gives 2)."""
    c = _col(col)
    return F.when(c.rlike(NUMBER_PATTERN),
                  c.try_cast("decimal(38,0)").try_cast("int"))


def card_number(col: str | Column) -> Column:
    """A card number of up to 20 digits as ``decimal(20,0)``."""
    c = _col(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("decimal(20,0)"))


def card_expiry(col: str | Column) -> Column:
    """``mm/yy`` as midnight of the first day of that month, year 20yy."""
    c = _col(col)
    month = F.substring(c, 1, 2).try_cast("int")
    year = F.substring(c, 4, 2).try_cast("int") + F.lit(2000)
    return F.when(c.rlike(EXPIRY_PATTERN),
                  F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)))


def packaging_parts(col: str | Column) -> tuple[Column, Column, Column]:
    """Split ``type amount unit`` into (type, integer amount, unit).

    The unit is all text after the second blank, so ``box 25 fl oz`` gives
    ``('box', 25, 'fl oz')``. Missing parts are NULL.
    """
    parts = F.split(_col(col), " ", 3)
    pack_type = F.nullif(F.get(parts, 0), F.lit(""))
    amount = plain_int(F.get(parts, 1))
    unit = F.nullif(F.get(parts, 2), F.lit(""))
    return pack_type, amount, unit


def initial(col: str | Column, upper: bool = True) -> Column:
    """The first character of a label, optionally upper-cased, as a one-letter code."""
    first = F.substring(_col(col), 1, 1)
    return F.upper(first) if upper else first


def month_label(col: str | Column) -> Column:
    """A ``yyyy-MM`` label of a timestamp (calendar year, not week year), independent of the session zone."""
    c = _col(col)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))
