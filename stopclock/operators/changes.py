"""Change detection between two snapshots of a keyed table."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, struct


def diff_rows(
    before: DataFrame,
    after: DataFrame,
    key_columns: Sequence[str],
    ignore: Collection[str | None] = (),
) -> DataFrame:
    """Return one row per changed key, with the full rows in the `before` and `after` structs.

    `before` is null for an insert and `after` for a delete. Comparisons are null-safe and exclude
    the columns in `ignore`.
    """
    column_names = before.columns

    def build_equality_sql(columns: Sequence[str]) -> str:
        return " AND ".join(f"before.`{name}` <=> after.`{name}`" for name in columns)

    compared_columns = [name for name in column_names if name not in ignore]
    return (
        before.select(struct(*column_names).alias("before"))
        .join(
            after.select(struct(*column_names).alias("after")),
            expr(build_equality_sql(key_columns)),
            "full",
        )
        .where(
            f"before IS NULL OR after IS NULL OR NOT ({build_equality_sql(compared_columns)})"
        )
    )


def count_changes(changes: DataFrame, group_by: str) -> DataFrame:
    """Count inserts, updates and deletes, grouped by a non-null column.

    A row that changes group counts as a delete in the old group and an insert in the new one.
    """
    change_events = expr(f"""inline(CASE
        WHEN before.`{group_by}` = after.`{group_by}` THEN array(named_struct('value', after.`{group_by}`, 'effect', 'updated'))
        ELSE array(
            named_struct('value', before.`{group_by}`, 'effect', 'deleted'),
            named_struct('value', after.`{group_by}`, 'effect', 'inserted'))
        END)""")
    counts = [
        count_if(col("effect") == change_type).alias(f"nb_{change_type}")
        for change_type in ("inserted", "updated", "deleted")
    ]
    return (
        changes.select(change_events)
        .dropna()
        .groupBy(col("value").alias(group_by))
        .agg(*counts)
    )
