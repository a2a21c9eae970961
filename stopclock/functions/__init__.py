"""Column expressions. All use built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def any_of(conditions: dict[str, Column]) -> Column:
    """Combine the labelled conditions with a logical OR."""
    combined, *remaining = conditions.values()
    for condition in remaining:
        combined = combined | condition
    return combined
