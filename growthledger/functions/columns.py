"""Column-or-name argument handling shared by all column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Return a Column for a column or column name, as Spark's built-in functions accept both."""
    return F.col(col) if isinstance(col, str) else col
