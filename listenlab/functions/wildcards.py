"""The 78 single-letter wildcard patterns used for random catalog searches.

Within a job, each wildcard is represented by an integer code: its index in ``WILDCARDS``.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    expr,
    get,
    lit,
    split,
    translate,
)

# LIKE patterns for names that start with, end with or contain a letter.
_PATTERN_FORMATS = ("{}%", "%{}", "%{}%")
WILDCARDS = tuple(
    fmt.format(letter) for fmt in _PATTERN_FORMATS for letter in ascii_lowercase
)

# Code for a search without a wildcard, which matches every item.
NO_WILDCARD = len(WILDCARDS)


def _wildcard_array() -> Column:
    return split(lit(" ".join(WILDCARDS)), " ")


def encode_wildcard(pattern: Column) -> Column:
    """Return a pattern's code: ``NO_WILDCARD`` if null, or -1 (matches nothing) if unknown."""
    return coalesce(
        array_position(_wildcard_array(), pattern).cast("int") - 1, lit(NO_WILDCARD)
    )


def decode_wildcard(code: Column | str) -> Column:
    """Return the pattern for a wildcard code."""
    return get(_wildcard_array(), code)


def fold_ascii_case(name_col: str) -> Column:
    """Lowercase A-Z only. ``lower`` would also map the Kelvin sign to "k" and cause a match."""
    return translate(name_col, ascii_uppercase, ascii_lowercase)


def match_wildcards(folded_name_col: str) -> Column:
    """Return a boolean array, indexed by wildcard code, of the wildcards a name matches."""
    predicates = ", ".join(
        f"{folded_name_col} LIKE '{pattern}'" for pattern in WILDCARDS
    )
    return expr(f"array({predicates}, true)")
