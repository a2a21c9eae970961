"""Tests for temperature-based source mixing."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from stopclock.llm.mixing import mix_sources, temperature_exponent
from tests.llm.texts import documents, make_prose

SCHEMA = "doc_id long, text string, source string"
# With an exponent of 0.5, sources of 900 and 100 tokens get sampling weights of 3/4 and 1/4.
SIZES = {900: 1, 100: 1}
ENTROPY_AT_ONE_HALF = -(0.75 * math.log2(0.75) + 0.25 * math.log2(0.25))


@pytest.mark.parametrize(
    ("target_entropy", "max_repeats", "exponent"),
    [
        (ENTROPY_AT_ONE_HALF, None, 0.5),
        (None, 2.5, 0.5),
        (0.999, 2.5, 0.5),
        (0.1, 9, 1),
        (None, None, 0),
        (1, 1, 1),
    ],
)
def test_exponent_meets_target_entropy_subject_to_max_repeats(
    target_entropy, max_repeats, exponent
):
    assert temperature_exponent(
        SIZES, 1000, target_entropy, max_repeats
    ) == pytest.approx(exponent)


def test_rejects_budget_exceeding_repeat_limit():
    with pytest.raises(ValueError, match="cannot fill"):
        temperature_exponent(SIZES, 2001, 0.9, 2)


def test_fills_source_budgets_with_full_and_partial_epochs(spark):
    docs_df = documents(
        spark, [(n, "a b c d", "big" if n % 10 else None) for n in range(2000)], SCHEMA
    )
    options = {"target_entropy": ENTROPY_AT_ONE_HALF, "max_repeats": None}
    mixed_df = mix_sources(docs_df, **options)
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "InArrow" not in plan
    samples = mixed_df.collect()

    assert Counter((row.document.source, row.epoch) for row in samples) == {
        ("big", 0): 1500,
        (None, 0): 200,
        (None, 1): 200,
        (None, 2): 100,
    }
    assert len({(row.document.doc_id, row.epoch) for row in samples}) == len(samples)
    assert {row.document for row in samples} <= set(docs_df.collect())
    first_half_counts = Counter(
        row.document.source for row in samples if row.position < 0.5
    )
    assert first_half_counts["big"] / first_half_counts[None] == pytest.approx(
        3, rel=0.1
    )

    small_source_rows = sorted(
        (row.position, row.document.doc_id)
        for row in samples
        if row.document.source is None
    )
    doc_ids = [doc_id for _, doc_id in small_source_rows]
    assert (
        sorted(doc_ids[:200]) == sorted(doc_ids[200:400])
        and doc_ids[:200] != doc_ids[200:400]
    )
    assert set(mix_sources(docs_df.repartition(5), **options).collect()) == set(samples)
    assert set(mix_sources(docs_df, seed=1, **options).collect()) != set(samples)


def test_edge_case_rows_are_sampled_once_without_reweighting(spark):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, make_prose(0, 50_000), "c"),
        (None, "x y", None),
        (4, "z", "a"),
        (4, "z", "a"),
    ]
    mixed_df = mix_sources(documents(spark, rows, SCHEMA), target_entropy=0).select(
        "document.doc_id", "n_tokens"
    )
    assert Counter(mixed_df.collect()) == {
        (1, 1): 1,
        (2, 1): 1,
        (3, 50_001): 1,
        (None, 3): 1,
        (4, 2): 2,
    }


def test_accepts_custom_token_counts_and_budget(spark):
    docs_df = documents(spark, [(n, "", "ab"[n % 2]) for n in range(100)], SCHEMA)
    counts_df = (
        mix_sources(docs_df, budget=400, tokens=lit(10))
        .groupBy("document.source")
        .count()
    )
    assert dict(counts_df.collect()) == {"a": 20, "b": 20}


def test_empty_input_returns_no_samples(spark):
    assert mix_sources(documents(spark, [], SCHEMA)).count() == 0
