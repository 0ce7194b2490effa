"""Scalar column functions for item names, sizes, prices and links.

All are native Spark expressions (no UDF), so they run inside whole-stage code
generation. Where the catalog semantics follow Python string behaviour (what
counts as white space, what counts as a digit) the patterns spell that out.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and str.isspace() treat as white space.
PY_SPACE = (
    "\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000"
)

# Unit sizes in names: a number, optional white space, then ml, l, g or kg, any case.
UNIT_PATTERN = f"(?iu)(\\p{{Nd}}+(?:\\.\\p{{Nd}}+)?)[{PY_SPACE}]*(ml|l|g|kg)"

# A name whose spec is a final parenthesised part with no parentheses inside.
TAIL_PATTERN = "(?d)^(.*)\\(([^()]*)\\)$"


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, built from the character database."""
    source, target = [], []
    for code in range(0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd" and code > 0x7F:
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits(c) -> Column:
    """Maps every Unicode decimal digit to its ASCII digit."""
    return F.translate(col_of(c), _DIGITS_FROM, _DIGITS_TO)


def remove_whitespace(c) -> Column:
    """Deletes every LF, CR, tab and ASCII space; other spaces such as U+3000 stay."""
    return F.translate(col_of(c), "\n\r\t ", "")


def strip_label(c, label: str) -> Column:
    """Removes every occurrence of a label such as a capacity prefix."""
    return F.replace(col_of(c), F.lit(label), F.lit(""))


def first_int(c) -> Column:
    """The first run of decimal digits (any script) as a bigint; null when there is none."""
    run = F.regexp_extract(col_of(c), "(\\p{Nd}+)", 1)
    return F.when(run != "", ascii_digits(run).try_cast("bigint"))


# A number with thousands separators and a dropped fraction, and whether it counts units.
PRICE_NUMBER = (f"(\\p{{Nd}}++(?:[,，]\\p{{Nd}}{{3}}(?!\\p{{Nd}}))*+)(?:\\.\\p{{Nd}}++)?+([{PY_SPACE}]*+件)?+")


def price_amount_and_units(c) -> tuple[Column, Column]:
    """The first amount of a price text, and the number of units that it is for.

    A number before ``件`` counts units: ``2件199元`` is 199 for 2. Without such a
    number, or if it is 0, the price is for 1. Texts without an amount give null, as
    do numbers beyond a bigint.
    """
    numbers = F.regexp_extract_all(col_of(c), F.lit(PRICE_NUMBER), F.lit(0))

    def first(counts: bool) -> Column:
        found = F.get(F.filter(numbers, lambda x: x.endswith("件") if counts else ~x.endswith("件")), 0)
        digits = F.regexp_replace(F.regexp_extract(found, PRICE_NUMBER, 1), "[,，]", "")
        return F.when(found.isNotNull(), ascii_digits(digits))

    units = first(True)
    value = units.try_cast("bigint")
    return first(False).try_cast("bigint"), F.when(units.isNull() | (value == 0), F.lit(1)).otherwise(value)


def unit_spec(c) -> Column:
    """The first number with ml, l, g or kg, lower-cased with inner spaces kept; else null.

    No word boundary and no thousands separator: ``2 large`` gives ``2 l`` and
    ``1,000ml`` gives ``000ml``.
    """
    found = F.regexp_extract(col_of(c), UNIT_PATTERN, 0)
    return F.when(found != "", F.lower(found))


def strip_py_space(c) -> Column:
    """Strips leading and trailing white space as Python's str.strip() does."""
    return F.regexp_replace(col_of(c), f"^[{PY_SPACE}]+|[{PY_SPACE}]+\\z", "")


def clean_title(c, tag: str) -> Column:
    """Strips outer white space, then removes every occurrence of a shop tag; no second strip."""
    return F.replace(strip_py_space(c), F.lit(tag), F.lit(""))


def split_name_spec(c) -> tuple[Column, Column]:
    """Splits a promotion title into (name, spec).

    A title containing ``))`` is cut at its first ``(`` and the spec loses its last
    character. Otherwise a final ``(...)`` with no parentheses inside becomes the
    spec. Otherwise the title stays whole with a null spec; so does a ``))`` title
    with no ``(``.
    """
    name = col_of(c)
    cut = F.instr(name, "(")
    nested = (F.instr(name, "))") > 0) & (cut > 0)
    plain = (F.instr(name, "))") == 0) & name.rlike(TAIL_PATTERN)
    rest = F.substring(name, cut + 1, F.length(name))
    new_name = (
        F.when(nested, F.substring_index(name, "(", 1))
        .when(plain, F.regexp_extract(name, TAIL_PATTERN, 1))
        .otherwise(name)
    )
    spec = (
        F.when(nested, F.substring(rest, F.lit(1), F.length(rest) - 1))
        .when(plain, F.regexp_extract(name, TAIL_PATTERN, 2))
    )
    return new_name, spec


def build_url(*parts) -> Column:
    """Plain concatenation of literal strings and columns; null when any column is null."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def viewer_to_download(src) -> tuple[Column, Column]:
    """(viewer URL, file id): every ``preview`` becomes ``view``; the id is the second-last segment."""
    viewer = F.replace(col_of(src), F.lit("preview"), F.lit("view"))
    file_id = F.try_element_at(F.split(viewer, "/"), F.lit(-2))
    return viewer, file_id


def onclick_query(c) -> Column:
    """The first single-quoted string of an onclick handler, after its last ``?``."""
    quoted = F.get(F.split(col_of(c), "'"), 1)
    return F.substring_index(quoted, "?", -1)


def last_token(c, sep: str = " ") -> Column:
    """The last piece of a string split on a separator."""
    return F.try_element_at(F.split(col_of(c), sep), F.lit(-1))
