"""Column expressions for the composite key of a radio cell."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operator code and location area code. With the cell ID, they form a cell's key and sort order.
AREA = ("code", "lac")
CELL = (*AREA, "cellid")


def cell_label() -> Column:
    """Format the cell key as ``code:lac:cellid``."""
    return F.concat_ws(":", *(F.col(field).cast("string") for field in CELL))


def cell_fields(struct_col: str, prefix: str = "") -> list[Column]:
    """Extract the cell key from ``struct_col`` as top-level columns prefixed with ``prefix``."""
    return [F.col(struct_col)[field].alias(prefix + field) for field in CELL]
