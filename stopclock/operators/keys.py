"""Key-based deduplication, joins and constraint checks."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    desc,
    expr,
    get,
    isnull,
    lit,
    pmod,
    row_number,
    shiftright,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from stopclock.functions import ColumnOrName
from stopclock.functions.clock import instant_at

# Maximum Bloom filter size: number of pages and 64-bit words per page (4 MB in total).
_PAGES, _PAGE_WORDS = 2048, 256


class ConstraintError(ValueError):
    """Raised when rows violate a primary key, not-null or foreign key constraint."""


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)


def top_per(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `limit` rows per key, ranked from 1 in `rank_column`.

    Spark applies a limit on `row_number` both before and after the shuffle, so each map task
    emits at most `limit` rows per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_column, rank).where(f"{rank_column} <= {limit}")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to `order`."""
    return top_per(rows, key, order, 1, "_rank").drop("_rank")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest values in the `order` columns for each key."""
    return first_per_key(rows, key, [desc(name) for name in order])


def prepare_skew_join_lookup(lookup: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it to potentially skewed data.

    Spark only splits a skewed partition if the join itself shuffles both sides. An aggregate that
    is still partitioned by the join key would prevent that, so its partitioning is discarded.
    """
    return lookup.hint("rebalance")


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a growing table is not broadcast.

    Spark estimates the size of calls and predictions from their compressed files, which are 100x smaller.
    """
    return rows.hint("merge")


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    lookup = lookup.selectExpr(*(f"`{name}` AS `_other_{name}`" for name in key))
    join_condition = " AND ".join(f"`{name}` <=> `_other_{name}`" for name in key)
    return rows.join(lookup, expr(join_condition), how)


def semi_join(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in `lookup`, using null-safe equality."""
    return _null_safe_join(rows, lookup, key, "left_semi")


def anti_join(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in `lookup`, using null-safe equality."""
    return _null_safe_join(rows, lookup, key, "left_anti")


def might_contain_key(lookup: DataFrame, key: Sequence[str]) -> Column:
    """Build a null-safe Bloom filter predicate for the keys in `lookup`. Key types must match on both sides.

    The filtered rows are not shuffled, so this is a cheap prefilter for an exact check. There are no false
    negatives; the false positive rate is 0.2% at one million keys and increases beyond that.
    """
    key_hash = xxhash64(*key)
    return _bloom_might_contain(key_hash, lookup.select(key_hash.alias("hash")))


def filter_by_sparse_keys(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run `semi_join` after a Bloom filter to minimise the shuffle when few rows match. Key types must match."""
    return semi_join(
        rows.where(might_contain_key(lookup, key)), prevent_broadcast(lookup), key
    )


def may_have_checksum_mismatch(
    left: DataFrame, right: DataFrame, group_key: Sequence[str], columns: Sequence[str]
) -> Column:
    """Like `might_contain_key`, for the `group_key` values whose rows differ between two DataFrames in `columns`.

    Only a 64-bit checksum per group is shuffled.
    """
    key_hash = xxhash64(*group_key)
    return _bloom_might_contain(
        key_hash, _find_checksum_mismatches(left, right, key_hash, columns)
    )


def have_same_rows(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> bool:
    """Check whether two DataFrames have the same rows in `columns`, using a 64-bit checksum."""
    return _find_checksum_mismatches(left, right, lit(True), columns).isEmpty()


def _find_checksum_mismatches(
    left: DataFrame, right: DataFrame, key_hash: Column, columns: Sequence[str]
) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    digest = xxhash64(*columns, *map(isnull, columns)).alias("digest")
    sides = ((left, 1), (right, -1))
    signed_digests = union_all(
        rows.select(key_hash.alias("hash"), digest, lit(sign).alias("sign"))
        for rows, sign in sides
    )
    has_mismatch = expr(
        "sum(sign * shiftright(digest, 32)) <> 0 OR sum(sign * (digest & 4294967295)) <> 0 AS differs"
    )
    return signed_digests.groupBy("hash").agg(has_mismatch).where("differs")


def _bloom_might_contain(key_hash: Column, hashes: DataFrame) -> Column:
    def locate_bits(hash_value: Column) -> tuple[Column, Column, Column]:
        bit_fields = ((0, _PAGES), (16, _PAGE_WORDS), (32, 64), (40, 64), (48, 64))
        page, word, *bits = (
            pmod(shiftright(hash_value, shift), size).cast("int")
            for shift, size in bit_fields
        )
        first_mask, second_mask, third_mask = (
            call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits
        )
        return page, word, first_mask.bitwiseOR(second_mask).bitwiseOR(third_mask)

    def collect_dense_array(index_column: str) -> Column:
        # The outer transform only binds the map to a variable, so that it is built once.
        return expr(
            f"""transform(
            array(map_from_entries(collect_list(struct({index_column}, bits)))),
            known -> transform(sequence(0, array_max(map_keys(known))), i -> try_element_at(known, i)))[0] AS bits"""
        )

    key_masks = hashes.select(*locate_bits(col("hash"))).toDF("page", "word", "bits")
    words = key_masks.groupBy("page", "word").agg(bit_or("bits").alias("bits"))
    bitmap = (
        words.groupBy("page")
        .agg(collect_dense_array("word"))
        .agg(collect_dense_array("page"))
        .scalar()
    )
    page, word, mask = locate_bits(key_hash)
    return bitwise_not(zeroifnull(get(get(bitmap, page), word))).bitwiseAND(mask) == 0


def in_time_range(rows: DataFrame, column: str) -> Column:
    """Build a range predicate from the min and max of a timestamp column in `rows`, enabling file skipping."""
    min_micros, max_micros = rows.agg(
        F.min(unix_micros(column)), F.max(unix_micros(column))
    ).first()
    return col(column).between(instant_at(min_micros), instant_at(max_micros))


def any_null(columns: Sequence[str]) -> Column:
    """Build a predicate that is true if any of the columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def count_records_per_key(
    rows: DataFrame, key: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Count rows per key as `nb_records` and set `violation` to 'null_key', 'repeated_key' or null."""
    violation = when(any_null(key), "null_key").when(
        col("nb_records") > 1, "repeated_key"
    )
    counts = rows.groupBy(*within, *key).agg(count("*").alias("nb_records"))
    return counts.withColumn("violation", violation)


def find_key_violations(
    rows: DataFrame, key: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that are null or duplicated."""
    return count_records_per_key(rows, key, within).where("violation IS NOT NULL")


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintError`, with a few examples, if there are any violations."""
    examples = violations.take(3)
    if examples:
        raise ConstraintError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_primary_key(rows: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise `ConstraintError` unless the key is unique and non-null."""
    require_no_violations(
        find_key_violations(rows, key), f"{table} has null or repeated keys"
    )
