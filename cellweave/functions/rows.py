"""Generator expressions for reshaping rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_pairs(**columns: tuple[Column | str, Column | str]) -> Column:
    """Explode each row into two: one with the first value of each pair, one with the second."""
    row_fields = (
        {name: pair[index] for name, pair in columns.items()} for index in (0, 1)
    )
    return F.inline(F.array(*map(_named_struct, row_fields)))


def with_pushdown_barrier(**columns: Column | str) -> Column:
    """Wrap the named columns in a single-row generator to block predicate pushdown.

    The optimizer pushes a filter below a projection by inlining each referenced column's
    expression. When expensive expressions depend on each other, this multiplies the work. The
    optimizer does not inline expressions through a generator.
    """
    return F.inline(F.array(_named_struct(columns)))


def _named_struct(fields: dict[str, Column | str]) -> Column:
    return F.named_struct(
        *(arg for name in fields for arg in (F.lit(name), fields[name]))
    )
