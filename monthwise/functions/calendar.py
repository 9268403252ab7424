"""Month names, month numbers and period dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.text import col_of, missing_to_null, strip

# Three-letter month abbreviations, January first; a month's number is its position + 1.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def month_map() -> Column:
    """Literal map from abbreviation to month number."""
    pairs = []
    for number, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def month_name(c: str | Column) -> Column:
    """Stripped, title-cased month text; NULL when missing or a missing-value token."""
    text = strip(missing_to_null(col_of(c)))
    titled = F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))
    return F.when(col_of(c).isin(*MONTH_ABBREVIATIONS), col_of(c)).otherwise(titled)


def month_number(name: str | Column) -> Column:
    """1..12 for a normalized abbreviation Jan..Dec, else NULL."""
    return F.try_element_at(month_map(), col_of(name))


def header_month(text: str | Column, year: str | Column) -> Column:
    """The month (Jan..Dec) that a worksheet header names for ``year``, else NULL.

    After the three letters may come a dot; the year must follow, and last perhaps a note in
    brackets, such as (p). White space of any kind may stand before the year and the note.
    """
    text = strip(text)
    name = F.initcap(F.substring(text, 1, 3))
    after = F.regexp_replace(F.substring(text, 4, 1 << 30), r"^\.", "")
    without_note = F.regexp_replace(after, r"\([^)]*\)$", "")
    named = month_number(name).isNotNull() & (strip(without_note) == F.lpad(col_of(year).cast("string"), 4, "0"))
    return F.when(named, name)


def month_abbreviation(number: str | Column) -> Column:
    """Jan..Dec for 1..12, else NULL."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.try_element_at(names, col_of(number))


def period_date(year: str | Column, month: str | Column) -> Column:
    """First day of the month; NULL when either part is NULL or out of range."""
    y, m = col_of(year), col_of(month)
    return F.when(
        y.between(1, 9999) & m.between(1, 12), F.make_date(y, m, F.lit(1))
    )
