"""Column expressions that standardize the feed's text values.

Each function takes a Column of feed text and returns a Column, built only from
Spark's built-in functions so the whole cleaning step stays inside whole-stage
code generation. None of them depends on the session time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from partnerlens.schemas import NULL_TOKENS, UNKNOWN

# A finite decimal number: optional sign, digits with an optional point, and an
# optional exponent. Commas, currency signs, letters and blanks are not allowed.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
OUTER_BLANKS = r"^\s+|\s+$"
ONLY_BLANKS = r"^\s+$"

# The three click-date layouts of the feed, tried in this order: a regular
# expression that fixes the shape (day and month one or two digits, year four,
# nothing else) and the date pattern that reads it.
DATE_LAYOUTS = (
    ("M/D/YYYY", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    ("YYYY-M-D", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    ("D-M-YYYY", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
)


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the value is exactly one of the missing-value tokens."""
    col = as_column(c)
    if not tokens:
        return col
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def strip_blanks(c: Column | str) -> Column:
    """Remove outer white space, tabs included (``trim`` only removes spaces)."""
    return F.regexp_replace(as_column(c), OUTER_BLANKS, "")


def money_text(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Money text without tokens, '$', ',' or outer white space, ready to parse."""
    return strip_blanks(F.regexp_replace(null_if_token(c, tokens), "[$,]", ""))


def count_text(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Count text without tokens or outer white space, ready to parse."""
    return strip_blanks(null_if_token(c, tokens))


def _layout_date(text: Column, shape: str, pattern: str) -> Column:
    # The parse sits inside the shape test so that text of another layout is
    # never handed to the date parser, where a failed parse is expensive.
    parsed = F.when(text.rlike(shape), F.try_to_date(text, pattern))
    return F.when(F.year(parsed) >= 1, parsed)


def date_from_stripped(text: Column | str) -> Column:
    """Date of click-date text already stripped of outer white space, else NULL."""
    t = as_column(text)
    return F.coalesce(*[_layout_date(t, shape, pattern) for _, shape, pattern in DATE_LAYOUTS])


def parse_click_date(c: Column | str) -> Column:
    """Date of a click-date text in any of the three layouts, else NULL.

    The first layout that reads the stripped text as a real calendar date wins;
    impossible days, two-digit years, trailing times and junk give NULL.
    """
    return date_from_stripped(strip_blanks(c))


def click_date_layout(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Name of the layout a click date is written in, 'missing' or 'unparseable'."""
    raw = as_column(c)
    text = strip_blanks(raw)
    label = F.lit("unparseable")
    for name, shape, pattern in reversed(DATE_LAYOUTS):
        label = F.when(_layout_date(text, shape, pattern).isNotNull(), F.lit(name)).otherwise(label)
    missing = raw.isNull() | raw.isin(list(tokens)) if tokens else raw.isNull()
    return F.when(missing, F.lit("missing")).otherwise(label)


def money_from_text(text: Column | str) -> Column:
    """DECIMAL(12,2) of prepared money text (see :func:`money_text`), else NULL."""
    t = as_column(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(12,2)"))


def parse_money(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Exact DECIMAL(12,2) of a money text, else NULL.

    Every '$' and ',' is removed, then outer white space; what remains must be a
    finite number, rounded half away from zero to cents and fitting 12 digits.
    """
    return money_from_text(money_text(c, tokens))


def count_from_text(text: Column | str) -> Column:
    """BIGINT of prepared count text (see :func:`count_text`), truncated toward zero."""
    text = as_column(text)
    integer_digits = F.regexp_extract(text, r"^([+-]?[0-9]*)", 1)
    plain = F.when(integer_digits.rlike(r"[0-9]"), integer_digits.try_cast("bigint")).otherwise(
        F.lit(0).cast("bigint")
    )
    scientific = text.try_cast("decimal(38,18)").try_cast("bigint")
    return (
        F.when(text.rlike(PLAIN_NUMBER_PATTERN), plain)
        .when(text.rlike(NUMBER_PATTERN), scientific)
        .cast("bigint")
    )


def parse_count(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Whole number of a count text, truncated toward zero, else NULL.

    Plain numbers are truncated exactly by keeping their integer digits; numbers
    with an exponent go through an exact decimal. Values beyond BIGINT are NULL.
    """
    return count_from_text(count_text(c, tokens))


def parse_row_id(c: Column | str) -> Column:
    """The feed row number as BIGINT when the text is an integer, else NULL."""
    col = as_column(c)
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def fill_label(c: Column | str, tokens: Sequence[str] = NULL_TOKENS, label: str = UNKNOWN) -> Column:
    """The text as read, or 'Unknown' when it is NULL or a missing-value token."""
    return F.coalesce(null_if_token(c, tokens), F.lit(label))


def is_blank(c: Column | str) -> Column:
    """Non-empty text made only of white space."""
    return as_column(c).rlike(ONLY_BLANKS)


def is_padded(c: Column | str) -> Column:
    """Text that starts or ends with white space but is not blank."""
    col = as_column(c)
    return col.rlike(r"^\s|\s$") & ~col.rlike(ONLY_BLANKS)
