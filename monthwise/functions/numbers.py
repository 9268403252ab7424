"""Numeric column expressions: amounts, years and division with spreadsheet semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.text import WHITE_SPACE, col_of

# A plain decimal number, with white space of any kind around it: optional sign, digits with an optional
# point (or a leading point), optional exponent. Anything else ((S), 1,234, $5, inf, nan, 4 521) is not a number.
_SPACES = "[" + "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE) + "]*"
NUMBER_PATTERN = rf"^{_SPACES}([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){_SPACES}$"

AMOUNT_TYPE = "decimal(18,2)"


def _number_text(c: str | Column) -> Column:
    """The number in the field without white space around it; empty when it doesn't read as a plain number.

    One match finds both, as every delivered line passes here."""
    return F.regexp_extract(col_of(c), NUMBER_PATTERN, 1)


def amount(c: str | Column) -> Column:
    """Parse text into decimal(18,2), rounding half away from zero; NULL when unparsable or
    too large for the type. The row itself is always kept."""
    return _number_text(c).try_cast(AMOUNT_TYPE)


def amount_out_of_range(c: str | Column) -> Column:
    """True only when the text is a finite number too large for decimal(18,2)."""
    text = _number_text(c)
    return F.coalesce((text != "") & text.try_cast(AMOUNT_TYPE).isNull(), F.lit(False))


def strict_year(c: str | Column) -> Column:
    """The field as a whole year from 1 to 9999, else NULL; never truncated or wrapped.

    Four plain digits, as nearly all years are written, are cast at once; other texts are looked at closely.
    """
    plain = col_of(c)
    text = _number_text(c)
    value = text.try_cast("decimal(38,33)")  # room for every year, and for long fractions
    whole = (value == F.floor(value)) & (text.rlike("[eE]") | text.rlike(r"^[^.]*\.?0*$"))
    closely = F.when(whole & (value >= 1) & (value <= 9999), value.cast("int"))
    return F.when(plain.rlike("^[1-9][0-9]{3}$"), plain.try_cast("int")).otherwise(closely)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator in double with IEEE sign semantics and no NaN.

    x / 0 gives +Infinity or -Infinity by the sign of x, 0 / 0 gives NULL, and NULL
    operands give NULL. Safe under ANSI mode.
    """
    n = col_of(numerator).cast("double")
    d = col_of(denominator).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
    )


def percent_change(current: str | Column, previous: str | Column) -> Column:
    """(current / previous - 1) * 100 with the division rules of :func:`ratio`."""
    return (ratio(current, previous) - F.lit(1.0)) * F.lit(100.0)
