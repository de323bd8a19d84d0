"""Column predicates and lookup helpers for strings and numbers."""

import sys
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, expr, lit, try_element_at


def is_finite(col_name: str) -> Column:
    """Check that a number is neither NaN nor infinite, using a range to allow predicate pushdown."""
    return col(col_name).between(-sys.float_info.max, sys.float_info.max)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def contains_any(col_name: str, substrings: Iterable[str]) -> Column:
    """Check whether the column contains any of ``substrings`` (case-sensitive)."""
    return any_of(col(col_name).contains(substring) for substring in substrings)


def all_not_null(*col_names: str) -> Column:
    """Check that all the given columns are non-null."""
    return expr(" AND ".join(f"{col_name} IS NOT NULL" for col_name in col_names))


def map_values(col_name: str, mapping: Mapping) -> Column:
    """Look up the column's value in a small constant ``mapping``; null if the key is missing."""
    map_col = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(map_col, col(col_name))
