"""Missing-value predicates.

A measure is missing when it is NULL or NaN. Spark orders NaN above every
number and lets it poison sums, so NaN is normalised to NULL wherever a value
leaves the library as a result, and completeness checks test both.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: str | Column) -> Column:
    """True when the value is NULL or NaN."""
    c = _c(c)
    return c.isNull() | F.isnan(c)


def present(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c)


def all_present(cols: Iterable[str | Column]) -> Column:
    """True when every column is present.

    Written as explicit per-column terms (not ``na.drop``) so the optimizer can
    turn a left join followed by this filter into an inner join.
    """
    return reduce(lambda a, b: a & b, [present(c) for c in cols])


def any_missing(cols: Iterable[str | Column]) -> Column:
    return ~all_present(cols)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(_c(c), F.lit(None).cast("double"))
