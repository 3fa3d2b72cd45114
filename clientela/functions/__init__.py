"""Column expressions that use only built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**expressions: ColumnOrName) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` or ``agg``."""
    return [
        as_column(expression).alias(name) for name, expression in expressions.items()
    ]
