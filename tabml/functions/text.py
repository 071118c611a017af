"""Text normalisation and parsing expressions for raw extract fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A whole number: optional sign, digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


# ASCII white space trimmed from text fields: space, tab, newline, carriage return, vertical tab, form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def strip_blank(c: Column) -> Column:
    """Trim surrounding white space; an empty result becomes null."""
    t = F.trim(c, F.lit(WHITESPACE))
    return F.when(t != "", t)


def parse_decimal(text: Column) -> Column:
    """Read already trimmed text as a double when it is a decimal number, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def canonical_value(text: Column, allowed: list[str]) -> Column:
    """The allowed value equal to text ignoring case, in its listed spelling, else null."""
    # One look-up reads the text once, where a chain of comparisons would trim it again for each value.
    known = {value.lower(): value for value in reversed(allowed)}
    return F.try_element_at(F.create_map(*[F.lit(part) for pair in known.items() for part in pair]), F.lower(text))
