"""Parsing of the raw text cells: periods, labels, area codes and numbers.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation and are pushed through unions and joins by Catalyst.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A period starts with a four-digit year, then '.' or the Korean year marker
# '년', then a one- or two-digit month; whatever follows ('월', ' M') is ignored.
PERIOD_PATTERN = r"^([0-9]{4})[.년]([0-9]{1,2})"
# A plain decimal number after trimming and removing thousands commas.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DIGITS_PATTERN = r"^[0-9]+$"
# Industry labels: one letter code A to U, a space, then the name.
INDUSTRY_PATTERN = r"^([A-U]) (.+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(c: Column | str) -> Column:
    """Trim and collapse inner white-space runs to one space; case kept.

    Most labels have single blanks only. They skip the regular expression, which
    costs several times as much as looking for other white space.
    """
    text = _col(c)
    uneven = reduce(Column.__or__, [text.contains(blank) for blank in ("  ", "\t", "\n", "\v", "\f", "\r")])
    return F.trim(F.when(uneven, F.regexp_replace(text, r"\s+", " ")).otherwise(text))


def _period_head(c: Column | str) -> tuple[Column, Column, Column]:
    """(year text, month int, is-valid) of a raw period text.

    One regular-expression match per row: the whole match ('2017.1',
    '2023년01') is shared by the three parts, so code generation evaluates it
    once (common subexpression), and the parts are plain substrings.
    """
    head = F.regexp_extract(F.trim(_col(c)), PERIOD_PATTERN, 0)
    year = F.substring(head, 1, 4)
    month = F.substring(head, 6, 2).try_cast("int")
    return year, month, (head != "") & month.between(1, 12)


def period_year(c: Column | str) -> Column:
    """Year of a raw period text, NULL when the text is not a valid period."""
    year, _, ok = _period_head(c)
    return F.when(ok, year.try_cast("int"))


def period_month(c: Column | str) -> Column:
    """Month (1-12) of a raw period text, NULL when not a valid period."""
    _, month, ok = _period_head(c)
    return F.when(ok, month)


def period_year_month(c: Column | str) -> Column:
    """Canonical 'yyyy-MM' of '2017.1', '2017.01', '2017.01 M', '2023년01월'.

    The usual forms are told by their characters alone; the regular expression reads the others.
    """
    text = F.trim(_col(c))
    first, second = F.substring(text, 1, 4), F.lpad(F.substring(text, 6, 2), 2, "0")
    # four characters reach 1000 only if all of them are digits
    usual = (first.try_cast("int").between(1000, 9999) & F.substring(text, 5, 1).isin(".", "년")
             & second.isin([f"{m:02d}" for m in range(1, 13)]))
    year, month, ok = _period_head(c)
    return (F.when(usual, F.concat(first, F.lit("-"), second))
            .when(ok, F.concat(year, F.lit("-"), F.lpad(month.cast("string"), 2, "0"))))


def year_of(year_month: Column | str) -> Column:
    """Integer year of a 'yyyy-MM' period key."""
    return F.substring(_col(year_month), 1, 4).cast("int")


def month_of(year_month: Column | str) -> Column:
    """Integer month of a 'yyyy-MM' period key."""
    return F.substring(_col(year_month), 6, 2).cast("int")


def _number_text(c: Column | str) -> Column:
    return F.replace(F.trim(_col(c)), F.lit(","), F.lit(""))


def parse_number(c: Column | str) -> Column:
    """Decimal text (thousands commas allowed) to double; markers and junk to NULL."""
    text = _number_text(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Integer text (thousands commas allowed) to bigint; anything else to NULL."""
    text = _number_text(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_bad_number(c: Column | str) -> Column:
    """True when the text does not parse as a decimal number (NULL included)."""
    return parse_number(c).isNull()


def area_id_from_code(c: Column | str) -> Column:
    """Trimmed all-digit area code as bigint, else NULL."""
    code = F.trim(_col(c))
    return F.when(code.rlike(DIGITS_PATTERN), code.try_cast("bigint"))


def thousands_exact(value: Column | str) -> Column:
    """A value given in thousands, times 1000, truncated toward zero.

    The multiplication is done in decimal so that e.g. 1.001 thousand gives
    1001 persons, not 1000 as binary floating point would. A value too large for
    that gives NULL.
    """
    return (_col(value).try_cast("decimal(27,9)") * F.lit(1000)).try_cast("bigint")


def industry_code(label: Column | str) -> Column:
    """Letter code of a cleaned industry label, NULL for subtotals."""
    code = F.regexp_extract(_col(label), INDUSTRY_PATTERN, 1)
    return F.when(code != "", code)


def industry_name(label: Column | str) -> Column:
    """Name part of a cleaned industry label, NULL for subtotals."""
    name = F.regexp_extract(_col(label), INDUSTRY_PATTERN, 2)
    return F.when(name != "", name)
