"""Column expressions that use only built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as built-in Spark functions do."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a generator to block predicate pushdown, so it is evaluated only where it is selected.

    Spark inlines a column's expression into every filter on that column, which for parsing expressions can cost
    more than the rest of the query. It does not inline through a generator.
    """
    return explode(array(expr))
