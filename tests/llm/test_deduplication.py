"""Tests for substring deduplication and near-duplicate detection against brute-force references."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopclock.llm import chunks
from stopclock.llm.arrays import mix64
from stopclock.llm.components import label_components
from stopclock.llm.jaccard_join import (
    remove_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from stopclock.llm.recompression import find_window_anchors
from stopclock.llm.substring_dedup import deduplicate_substrings
from stopclock.llm.words import WORD_PATTERN
from stopclock.scratch import workspace
from tests.llm.texts import EDGE_CASE_TEXTS, changed, documents, make_prose


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def make_numbered_words(first, last):
    return " ".join(f"w{number}" for number in range(first, last + 1))


@settings(deadline=None, max_examples=200)
@given(
    st.tuples(*[st.lists(st.integers(1, 4), max_size=30)] * 4),
    st.integers(1, 21),
    st.integers(0, 99),
)
def test_equal_windows_have_equal_anchor_hashes_regardless_of_context(
    parts, width, seed
):
    shared, prefix, middle, suffix = parts
    words = prefix + shared + middle + shared * 2 + suffix + shared
    anchor_hashes, anchor_ids = find_window_anchors(
        mix64(np.array(words, np.uint64) + 10 * seed), width
    )
    for a, b in itertools.combinations(range(len(words) - width + 1), 2):
        if words[a : a + width] == words[b : b + width]:
            assert (
                anchor_hashes[a] == anchor_hashes[b] and anchor_ids[a] != anchor_ids[b]
            )


def test_anchors_are_far_fewer_than_windows():
    _, anchor_ids = find_window_anchors(
        mix64(np.arange(1, 20_000, dtype=np.uint64)), 20
    )
    assert len(set(anchor_ids)) < len(anchor_ids) / 4


@pytest.mark.parametrize("window", [3, 20])
def test_substring_dedup_matches_brute_force(spark, window):
    rng, passage = random.Random(1), make_prose(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(2, 40_000),
        "ha " * 900,
        "tick tock " * 400,
        "ha " * 19,
        "ha " * 20,
    ]
    texts += [
        f"{make_prose(n, n)}\n{changed(passage, n % 3 / 30, n)} {make_prose(-n, n % 7)}"
        for n in range(60)
    ]
    texts += [
        f"{make_numbered_words(100 * n, 100 * n + n % 9)} "
        * (21 // (n % 9 + 1) + n // 9)
        for n in range(45)
    ]
    texts += [passage] * 30 + [
        " ".join(rng.choices("ab", [9, 1], k=150)) for _ in range(20)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [(700, make_prose(700, 50))] * 2 + [
        (None, passage + " " + make_prose(701, 30))
    ]

    seen, expected = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = tuple(
            word for index, word in enumerate(words) if index not in removed
        )
        expected[
            doc_id, len(words), len(removed), frozenset(removed), remaining_words
        ] += 1

    actual = Counter()
    for row in deduplicate_substrings(
        documents(spark, rows), window, chunk_bytes=50_000
    ).collect():
        removed = frozenset(index for span in row.removed for index in range(*span))
        actual[
            row.document.doc_id,
            row.n_words,
            row.n_removed,
            removed,
            tuple(split_words(row.document.text)),
        ] += 1
    assert actual == expected


def test_substring_dedup_preserves_other_text_and_columns(spark):
    rows = [
        (1, make_numbered_words(1, 20)),
        (2, f" a\tb\n{make_numbered_words(1, 20)}\n\nc  d "),
        (3, f"{make_numbered_words(1, 19)} z"),
        (4, None),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "timestamp_seconds(doc_id) AS seen", "map('k', doc_id) AS tags"
    )
    deduped_df = deduplicate_substrings(docs_df).select("document.*").orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == [
        rows[0][1],
        " a\tb\nc  d ",
        rows[2][1],
        None,
    ]
    assert deduped_df.drop("text").collect() == docs_df.drop("text").collect()


def shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(rows, threshold_pct):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(shingle_sets, 2):
        is_candidate = shingles_a and None not in (a, b) and b not in components[a]
        if is_candidate and 100 * len(shingles_a & shingles_b) >= threshold_pct * len(
            shingles_a | shingles_b
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(doc_shingles), min(components[doc_id]))
        for doc_id, doc_shingles in shingle_sets
    )


@pytest.mark.parametrize("percent", [80, 45])
def test_near_duplicate_clusters_match_brute_force(spark, percent):
    rng = random.Random(2)
    base_text = make_prose(3, 120)
    boilerplate = make_prose(4, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two  words",
        "two words more",
        "É",
        "é",
    ]
    texts += [changed(base_text, n % 5 / 100, n) for n in range(150)]
    texts += [f"{boilerplate} {make_prose(n % 40, n % 25)}" for n in range(80)]
    texts += [make_numbered_words(6 * n, 6 * n + 70) for n in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 90))) for _ in range(80)]
    texts += [make_prose(5, 9000), changed(make_prose(5, 9000), 0.01, 0)]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    rows += [rows[40], (None, base_text), (5000, base_text), (5000, boilerplate)]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), percent=percent, group_shingles=600, chunk_bytes=60_000
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_components(
        rows, percent
    )


def test_similar_pairs_match_brute_force_with_multiple_chunks_per_task(
    spark, monkeypatch
):
    monkeypatch.setattr(chunks, "MOST_TASKS", 3)
    texts = [
        *(changed(make_prose(6, 100), n % 4 / 100, n) for n in range(60)),
        *(make_numbered_words(n, n + 30) for n in range(20)),
    ]
    shingle_sets = list(map(shingles, texts))
    expected = {
        (shingle_sets.index(s), a): 1
        for a, s in enumerate(shingle_sets)
        if shingle_sets.index(s) < a
    }
    for a, b in itertools.combinations(
        sorted(set(map(shingle_sets.index, shingle_sets))), 2
    ):
        if (
            jaccard := len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
        ) >= 0.8:
            expected[a, b] = jaccard
    pairs_df = find_similar_pairs(
        documents(spark, enumerate([*texts, None, ""])),
        group_shingles=600,
        chunk_bytes=5000,
    )
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    # Documents 1 and 2 meet the Jaccard threshold exactly (8/10); 3 and 4 fall below it (7/9).
    rows = [
        (2, make_numbered_words(1, 14)),
        (1, make_numbered_words(1, 12)),
        (3, make_numbered_words(21, 33)),
        (4, make_numbered_words(21, 31)),
    ]
    docs_df = documents(spark, [*rows, rows[1], (5, None), (6, ""), (None, rows[1][1])])
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 3, 4, 5, 6, None]
    )


def test_connected_components_merge_chains_and_stars_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(999, n) for n in range(200, 260)]
        + [(-7, 500), (500, -7)]
    )
    with workspace(spark) as save:
        edges_df = spark.createDataFrame(edges, "a long, b long")
        actual = dict(label_components(edges_df, save, edges_per_task=40).collect())
    assert actual == dict.fromkeys(range(101), 0) | dict.fromkeys(
        [999, *range(200, 260)], 200
    ) | {-7: -7, 500: -7}


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).count() == 0
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
