"""Text column expressions: whitespace stripping, missing-value tokens, labels and codes.

Every function here returns a Spark ``Column`` built from built-in expressions, so it stays
inside whole-stage code generation and can be used in any ``select``/``filter``.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that spreadsheet and CSV tools write for "no value"; a field equal to one of them,
# as a whole, is read as missing (the pandas default NA list plus the empty string).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _accent_folding() -> tuple[str, str]:
    """Lower-case Latin, Greek and Cyrillic letters that Unicode composes of a letter and accents,
    paired with that letter (é -> e, ế -> e, ή -> η). The letter й counts as one of its own."""
    accented, plain = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x0370, 0x0530), *range(0x1E00, 0x2000)):
        letter, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and all(map(unicodedata.combining, marks)) and chr(code).islower() and chr(code) != "й":
            accented.append(chr(code))
            plain.append(letter)
    return "".join(accented), "".join(plain)


ACCENTED_LETTERS, PLAIN_LETTERS = _accent_folding()
# Letters that compare as others when accents and case are ignored, and й when written as two characters.
SPELLINGS = (("и\u0306", "й"), ("ß", "ss"), ("æ", "ae"), ("œ", "oe"), ("ø", "o"), ("đ", "d"), ("ł", "l"), ("ς", "σ"))

# Every Unicode white-space character, tabs and no-break spaces included, which plain trim() misses.
WHITE_SPACE = "\t\n\x0b\f\r\x85" + "".join(
    chr(code) for code in range(0x10000) if unicodedata.category(chr(code)) in ("Zs", "Zl", "Zp")
)
# Java regex: with (?U), \s covers the same characters.
_ANY_SPACE = r"(?U)\s+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and no-break spaces too)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def missing_to_null(c: str | Column) -> Column:
    """NULL when the whole field equals a missing-value token, else the field unchanged."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_blank(c: str | Column) -> Column:
    """True when the field is NULL, a missing token, or empty once stripped."""
    text = strip(missing_to_null(c))
    return text.isNull() | (text == F.lit(""))


def marker_normalize(c: str | Column) -> Column:
    """Upper-case and delete every white-space character; NULL becomes ''.

    Section markers are compared on this form by whole-value equality.
    """
    return F.upper(F.regexp_replace(F.coalesce(col_of(c), F.lit("")), _ANY_SPACE, ""))


def code_normalize(value: str | Column, is_numeric: str | Column) -> Column:
    """Industry code text from a worksheet cell.

    A numeric cell holding a whole number loses its fractional part (``4422.0`` -> ``4422``);
    other numeric cells keep their text. Text cells are stripped, and become NULL when
    nothing remains; text is never re-read as a number, so ``441.0`` as text stays.
    """
    value, is_numeric = col_of(value), col_of(is_numeric)
    as_double = value.try_cast("double")
    whole = as_double.isNotNull() & ~F.isnan(as_double) & (as_double == F.floor(as_double))
    whole_digits = F.when(
        value.rlike(r"^[+-]?\d+(\.0*)?$"), F.regexp_replace(value, r"\.0*$", "")
    ).otherwise(value.try_cast("decimal(38,0)").cast("string"))
    stripped = strip(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(is_numeric & whole, whole_digits)
        .when(is_numeric, value)
        .otherwise(F.when(stripped != "", stripped))
    )


def label_key(c: str | Column) -> Column:
    """The label's comparison key: lower case with accents folded, so labels equal ignoring
    case and accents get the same key. A plain string, so grouping and joins on it stay
    hash-based and code-generated. Pure-ASCII labels (one byte per character) only need
    lower-casing, which skips the slower folding for most rows."""
    c = col_of(c)
    folded = F.translate(F.lower(c), ACCENTED_LETTERS, PLAIN_LETTERS)
    for letter, plain in SPELLINGS:
        folded = F.replace(folded, F.lit(letter), F.lit(plain))
    folded = F.regexp_replace(folded, r"\p{M}+", "")
    return F.when(F.octet_length(c) == F.char_length(c), F.lower(c)).otherwise(folded)


def smallest(c: str | Column) -> Column:
    """The smallest of a group's few distinct texts, in code-point order.

    For ``min`` Spark would drop the ``distinct`` before it and sort every row instead."""
    return F.array_min(F.collect_list(c))


def label_column_name(label: str) -> str:
    """Column name for a label in a wide table: accents dropped, lower case, each run of
    characters other than a-z and 0-9 made one underscore, outer underscores removed."""
    plain = unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"[^a-z0-9]+", "_", plain.lower()).strip("_")
