"""Temperature sampling: weight each source by a power of its size and sample its share of the token budget.

Documents are processed with DataFrame functions only. Each source is hash-partitioned into about sqrt(n)
blocks, where n is the number of documents, so window partitions are limited to about sqrt(n) rows per source.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from stopclock.llm.words import WORD_PATTERN
from stopclock.scratch import staged, stash

_BISECTION_STEPS = 50
_MAX_KEY = 2**63 - 1


def temperature_exponent(
    sources_by_size: Mapping[int, int],
    budget: float,
    target_entropy: float | None,
    max_repeats: float | None,
) -> float:
    """Return the exponent to apply to the sources' token shares, from 1 (proportional) to 0 (uniform).

    Picks the largest exponent whose weights reach `target_entropy`, given as a fraction of the maximum
    entropy, and increases it if needed so that no source is read more than `max_repeats` times.
    `sources_by_size` maps each token count to the number of sources of that size.
    """
    total = sum(size * count for size, count in sources_by_size.items())
    num_sources = sum(sources_by_size.values())
    if max_repeats is not None and budget > max_repeats * total:
        raise ValueError(
            f"{total} tokens cannot fill a budget of {budget} with {max_repeats} repeats"
        )

    def is_below_target_entropy(exponent: float) -> bool:
        norm = _sum_of_powers(sources_by_size, exponent)
        weights = (
            (size**exponent / norm, count) for size, count in sources_by_size.items()
        )
        entropy = -math.fsum(
            count * weight * math.log(weight) for weight, count in weights
        )
        return target_entropy is None or entropy < target_entropy * math.log(
            num_sources
        )

    def is_within_repeat_limit(exponent: float) -> bool:
        min_size = min(sources_by_size)
        smallest_source_repeats = (
            budget
            * min_size**exponent
            / _sum_of_powers(sources_by_size, exponent)
            / min_size
        )
        return max_repeats is None or smallest_source_repeats <= max_repeats

    return _bisect_threshold(
        lambda exponent: is_below_target_entropy(exponent)
        and is_within_repeat_limit(exponent)
    )


def _sum_of_powers(sources_by_size: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in sources_by_size.items())


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the smallest value that satisfies `predicate`. Return 1 if none does."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def mix_sources(
    documents: DataFrame,
    *,
    budget: int | None = None,
    target_entropy: float | None = 0.999,
    max_repeats: float | None = 2.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample `budget` tokens (default: the corpus total), weighting sources by `temperature_exponent`.

    Each `source` is read in epochs, with its blocks reshuffled every epoch, until its quota is met to
    within half a document. Returns one row per sample with the full input row as `document`, its
    `n_tokens`, the `epoch`, the source's `weight` and the `exponent`. Sorting by `position`, which runs
    from 0 to 1, interleaves the sources' blocks proportionally.

    `tokens` defaults to the word count plus one end token. Every document counts as at least 1 token,
    including null and empty texts, and none is truncated. A null source is treated as its own source.
    Duplicate rows are sampled together, and null ids get no special handling. Empty input returns no rows.
    """
    if tokens is None:
        tokens = regexp_count("text", lit(WORD_PATTERN)) + 1
    keyed = documents.select(
        struct("*").alias("document"),
        # Wrap the source in a struct to make the join key null-safe.
        struct("source").alias("origin"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
        greatest(tokens.cast("long"), lit(1)).alias("n_tokens"),
    )
    with staged(keyed.drop("document")) as doc_sizes:
        source_sizes = doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("size"))
        # Safe to collect: n tokens allow fewer than sqrt(2n) distinct sizes, regardless of the source count.
        sources_by_size = dict(source_sizes.groupBy("size").count().collect()) or {
            budget or 1: 1
        }
        if budget is None:
            budget = sum(size * count for size, count in sources_by_size.items())
        exponent = temperature_exponent(
            sources_by_size, budget, target_entropy, max_repeats
        )
        weight = F.pow("source_tokens", lit(exponent)) / _sum_of_powers(
            sources_by_size, exponent
        )
        block = pmod("key", lit(math.isqrt(doc_sizes.count()) + 1))
        schedule = stash(
            _build_sampling_schedule(
                doc_sizes.withColumn("block", block), weight, budget, seed
            )
        )
    sampled = (
        keyed.withColumn("block", block)
        .join(schedule, ["origin", "block"])
        .where("key <= last_key")
    )
    return sampled.select(
        "document",
        "n_tokens",
        "epoch",
        "position",
        "weight",
        lit(exponent).alias("exponent"),
    )


def _build_sampling_schedule(
    doc_sizes: DataFrame, weight: Column, budget: int, seed: int
) -> DataFrame:
    """Return one row per sampled block and epoch. Each selects the block's documents with `key <= last_key`."""
    blocks = (
        doc_sizes.groupBy("origin", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn(
            "source_tokens", F.sum("block_tokens").over(Window.partitionBy("origin"))
        )
        .withColumn("weight", weight)
        .withColumn("quota", F.round(col("weight") * budget).cast("long"))
        .withColumn(
            "epoch", expr("explode(sequence(0, CAST(quota DIV source_tokens AS INT)))")
        )
    )
    sort_key = xxhash64(lit(seed), "origin", "epoch", "block")
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(sort_key, "block")
    preceding_tokens = expr("epoch * source_tokens - block_tokens") + F.sum(
        "block_tokens"
    ).over(epoch_window)
    scheduled = blocks.withColumn("room", col("quota") - preceding_tokens).where(
        "room > 0"
    )
    scheduled = scheduled.withColumn("position", expr("1 - room / quota"))

    columns = ["origin", "block", "epoch", "position", "weight"]
    full_blocks = scheduled.where("room >= block_tokens").select(
        *columns, lit(_MAX_KEY).alias("last_key")
    )
    partial_block_docs = doc_sizes.join(
        scheduled.where("room < block_tokens"), ["origin", "block"]
    )
    partial_blocks = (
        partial_block_docs.groupBy(*columns, "room", "key")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn(
            "middle",
            expr("sum(size) OVER (PARTITION BY origin, block ORDER BY key) - size / 2"),
        )
        .where("middle <= room")
        .groupBy(*columns)
        .agg(F.max("key").alias("last_key"))
    )
    return full_blocks.unionByName(partial_blocks)
