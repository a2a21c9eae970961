"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Count shingle frequencies across the corpus and apply a prefix filter: two matching documents must
   share one of their rarest shingles (`probes`), so documents whose probes are all unique are pruned.
2. Block the remaining documents by a MinHash of their rarer shingles (`family`). Documents that match
   the block's representative (`leader`, its most typical member) form one cluster (`team`), which is
   connected by construction, and the rest form another. Clusters are split into groups of bounded size.
3. Store the matrix sparsely: each group holds the union of its shingles, and an inverted index on the
   probes yields the candidate cluster pairs.
4. Filter and verify: a document's overlap with a group's union is an upper bound on its overlap with
   any member. Only documents whose bound meets the threshold are compared exactly with the members.

Clusters already known to be connected are not compared, so even a very large cluster of near-duplicates
costs one comparison per member. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from stopclock.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    flatten_list_array,
    concat_ranges,
    offsets_to_row_indices,
    mix64,
)
from stopclock.llm.chunks import (
    DocumentChunks,
    assign_buckets,
    pack_messages,
    unpack_messages,
)
from stopclock.llm.components import label_components, contract_to_stars
from stopclock.llm.corpus import dropping_shuffle_files
from stopclock.llm.words import shingle_sets
from stopclock.operators.keys import prepare_skew_join_lookup, first_per_key, union_all
from stopclock.scratch import SaveFn, stash, workspace

# Counts only define a global shingle order. Saturation or a hash collision (same bucket and `name`)
# makes that order less selective, but a count of 1 still guarantees that a shingle is unique.
_CHUNK_COUNT_DTYPE = np.dtype([("name", "<u4"), ("count", "u1")])
_CORPUS_COUNT_DTYPE = np.dtype([("name", "<u4"), ("count", "<f4")])
# Each member counts as at least this many shingles, which caps the number of members per group.
_MIN_WEIGHT = 64
_COLUMN_BATCH_SIZE = 4096

_SHINGLE_SET_SCHEMA = """doc_id long, n_shingles long, largest_partner long, family long, digest long, typicality double,
    shingles array<long>, probes array<long>"""
_SHINGLE_SET_KEY = ["family", "n_shingles", "digest"]


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    group_shingles: int = 1 << 16,
    chunk_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents match if their shingle sets (see `shingle_sets`) have a Jaccard similarity of at least
    `percent`. There are no false negatives, and texts are never truncated. Null texts and texts without
    words match nothing. Rows with the same id are treated as one node with all of their edges. Rows with
    a null id match nothing and get a null component. Empty input returns no rows.
    """
    spark = documents.sparkSession
    with workspace(spark) as save, dropping_shuffle_files(spark):
        profiles = save(
            _build_set_profiles(documents, shingle_words, percent, chunk_bytes)
        )
        edges = _build_spanning_edges(
            profiles.where("family IS NOT NULL"), percent, group_shingles, save
        )
        labelled = profiles.join(
            label_components(edges, save).withColumnRenamed("node", "doc_id"),
            "doc_id",
            "left",
        )
        return stash(
            labelled.selectExpr(
                "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
            )
        )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    group_shingles: int = 1 << 16,
    chunk_bytes: int = 4 << 20,
) -> DataFrame:
    """Return matching pairs (see `cluster_near_duplicates`) as (doc_id, other_id, jaccard), smaller id first.

    Documents with identical shingle sets are paired only with the smallest id among them, at similarity 1,
    and that document represents them in all other pairs. A cluster of n distinct near-duplicates produces
    up to n^2/2 pairs.
    """
    spark = documents.sparkSession
    with workspace(spark) as save, dropping_shuffle_files(spark):
        profiles = save(
            _build_set_profiles(documents, shingle_words, percent, chunk_bytes)
        ).where("family IS NOT NULL")
        cluster_key = expr("struct(family AS leader, false AS is_linked)")
        members = save(
            first_per_key(profiles, _SHINGLE_SET_KEY, ["doc_id"]).withColumn(
                "team", cluster_key
            )
        )
        group_pairs = _build_group_pairs(
            members, save(_find_candidate_cluster_pairs(members)), group_shingles, save
        )
        edges = group_pairs.mapInArrow(
            partial(_emit_all_edges, percent), "a long, b long, jaccard double"
        )
        pairs = edges.unionByName(
            _build_duplicate_edges(profiles).withColumn("jaccard", lit(1.0))
        ).where("a <> b")
        return stash(
            pairs.selectExpr(
                "least(a, b) AS doc_id", "greatest(a, b) AS other_id", "jaccard"
            ).distinct()
        )


def remove_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_near_duplicates` component, with all its columns.

    Duplicate ids are resolved by keeping the row whose text sorts first. All rows with a null id are kept.
    """
    duplicates = cluster_near_duplicates(documents, **options).where(
        "doc_id <> component_id"
    )
    rows = documents.select("doc_id", struct("*").alias("document"))
    canonical = rows.where("doc_id IS NOT NULL").join(duplicates, "doc_id", "left_anti")
    deduplicated = first_per_key(canonical, ["doc_id"], ["document.text"]).unionByName(
        rows.where("doc_id IS NULL")
    )
    return deduplicated.select("document.*")


def _build_set_profiles(
    documents: DataFrame, width: int, percent: int, chunk_bytes: int
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    chunks = DocumentChunks(documents, chunk_bytes)
    counts = chunks.replies(
        chunks.first_pass(partial(_emit_shingle_counts, width, chunks.count)),
        _aggregate_shingle_counts,
    )
    return chunks.next_pass(
        counts,
        partial(_profile_chunk_sets, width, percent, chunks.count),
        _SHINGLE_SET_SCHEMA,
    )


def _emit_shingle_counts(
    width: int, num_buckets: int, chunk: int, documents: pa.Table
) -> pa.Table:
    shingles, counts = np.unique(
        shingle_sets(documents["text"], width)[0], return_counts=True
    )
    records = np.empty(len(shingles), _CHUNK_COUNT_DTYPE)
    records["name"], records["count"] = shingles, np.minimum(counts, 255)
    return pack_messages(records, assign_buckets(shingles, num_buckets), chunk)


def _aggregate_shingle_counts(bucket: int, messages: pa.Table) -> pa.Table:
    records, senders = unpack_messages(messages, _CHUNK_COUNT_DTYPE)
    codes = pa.array(records["name"].copy()).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, records["count"])[codes]
    shared_idx = np.flatnonzero(totals > 1)
    replies = np.empty(len(shared_idx), _CORPUS_COUNT_DTYPE)
    replies["name"], replies["count"] = records["name"][shared_idx], totals[shared_idx]
    return pack_messages(replies, senders[shared_idx], bucket)


def _lookup_corpus_counts(
    shingles: np.ndarray, replies: pa.Table, num_buckets: int
) -> np.ndarray:
    records, buckets = unpack_messages(replies, _CORPUS_COUNT_DTYPE)
    reply_keys = pa.array(buckets.astype(np.uint64) << 32 | records["name"])
    lookup_keys = pa.array(
        assign_buckets(shingles, num_buckets) << 32 | shingles.astype(np.uint32)
    )
    return np.append(records["count"], 1)[
        pc.index_in(lookup_keys, value_set=reply_keys).fill_null(-1).to_numpy()
    ]


def _profile_chunk_sets(
    width: int,
    percent: int,
    num_buckets: int,
    _chunk: int,
    documents: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    """Return one profile row per document. Only match candidates have `family` and `shingles` populated."""
    shingles, offsets = shingle_sets(documents["text"], width)
    counts = _lookup_corpus_counts(shingles, replies, num_buckets)
    sizes = np.diff(offsets)
    num_unique = np.diff(lengths_to_offsets(counts == 1)[offsets])
    num_probes = sizes * (100 - percent) // 100 + 1
    is_candidate = (
        (sizes > 0)
        & (num_unique < num_probes)
        & documents["doc_id"].is_valid().to_numpy()
    )

    candidate_idx = concat_ranges(offsets[:-1], sizes * is_candidate)
    offsets = lengths_to_offsets(sizes * is_candidate)
    doc_idx = offsets_to_row_indices(offsets)
    starts = offsets[:-1][is_candidate]
    frequency_order = candidate_idx[np.lexsort((counts[candidate_idx], doc_idx))]
    shingles = shingles[frequency_order]
    counts = counts[frequency_order]

    # A frequency band around the last probe excludes both document-specific edits and common boilerplate.
    last_probe_counts = counts[(offsets[:-1] + num_probes - 1)[doc_idx]]
    in_band = (2 * counts > last_probe_counts) & (counts <= 2 * last_probe_counts)
    blocking_key, digest = np.zeros((2, len(documents)), np.uint64)
    blocking_key[is_candidate] = np.maximum.reduceat(mix64(shingles) * in_band, starts)
    digest[is_candidate] = np.add.reduceat(shingles, starts)
    num_shared_probes = (num_probes - num_unique) * is_candidate
    probes = shingles[concat_ranges(offsets[:-1] + num_unique, num_shared_probes)]
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_shingles": sizes,
            "largest_partner": (sizes - num_unique) * (100 + percent) // percent
            - sizes,
            "family": pa.array(blocking_key.view(np.int64), mask=~is_candidate),
            "digest": digest.view(np.int64),
            "typicality": np.bincount(doc_idx, in_band, len(documents))
            / np.maximum(sizes, 1),
            "shingles": to_list_array(shingles.view(np.int64), offsets),
            "probes": to_list_array(
                probes.view(np.int64), lengths_to_offsets(num_shared_probes)
            ),
        }
    )


def _meets_jaccard_threshold(other_col: str, percent: int) -> Column:
    overlap = size(array_intersect("shingles", other_col)).cast("long")
    return (
        overlap * (100 + percent)
        >= (size("shingles").cast("long") + size(other_col)) * percent
    )


def _build_duplicate_edges(profiles: DataFrame) -> DataFrame:
    """Return an edge from each document to the smallest id with an identical shingle set."""
    canonical_ids = profiles.groupBy(_SHINGLE_SET_KEY).agg(F.min("doc_id").alias("b"))
    return profiles.join(
        prepare_skew_join_lookup(canonical_ids), _SHINGLE_SET_KEY
    ).selectExpr("doc_id AS a", "b")


def _build_spanning_edges(
    profiles: DataFrame, percent: int, group_shingles: int, save: SaveFn
) -> DataFrame:
    """Return edges (a, b) that give the same connected components as the full similarity graph."""
    distinct = save(first_per_key(profiles, _SHINGLE_SET_KEY, ["doc_id"]))

    # A cluster is keyed by its block's representative and by whether its members match that representative.
    representatives = save(
        first_per_key(distinct, ["family"], [desc("typicality"), "doc_id"])
    )
    joined = distinct.join(
        representatives.selectExpr("family", "doc_id AS leader", "shingles AS theirs"),
        "family",
    )
    cluster_key = struct(
        "leader", _meets_jaccard_threshold("theirs", percent).alias("is_linked")
    )
    members = save(
        joined.select(
            cluster_key.alias("team"),
            "doc_id",
            "n_shingles",
            "largest_partner",
            "shingles",
            "probes",
        )
    )
    member_edges = members.where("team.is_linked").selectExpr(
        "doc_id AS a", "team.leader AS b"
    )

    cluster_pairs = save(
        _compare_representatives(
            _find_candidate_cluster_pairs(members), representatives, percent
        )
    )
    representative_edges = cluster_pairs.where("is_connected").selectExpr(
        "team.leader AS a", "other.leader AS b"
    )
    group_pairs = _build_group_pairs(
        members, cluster_pairs.where("NOT is_connected"), group_shingles, save
    )
    group_edges = group_pairs.mapInArrow(
        partial(_emit_star_edges, percent), "a long, b long"
    )
    return union_all(
        [
            _build_duplicate_edges(profiles),
            member_edges,
            representative_edges,
            group_edges,
        ]
    ).where("a <> b")


def _find_candidate_cluster_pairs(members: DataFrame) -> DataFrame:
    """Return the pairs of clusters that share at least one probe."""
    inverted_index = members.select(explode("probes").alias("probe"), "team").distinct()
    pairs = inverted_index.join(inverted_index.toDF("probe", "other"), "probe").select(
        "team", "other"
    )
    return pairs.where(
        "team < other OR (team = other AND NOT team.is_linked)"
    ).distinct()


def _compare_representatives(
    pairs: DataFrame, representatives: DataFrame, percent: int
) -> DataFrame:
    """Flag the cluster pairs that are already connected through their representatives."""
    joined = pairs.join(
        representatives.selectExpr("doc_id AS ours", "shingles"),
        expr("ours = team.leader"),
    ).join(
        representatives.selectExpr("doc_id", "shingles AS theirs"),
        expr("doc_id = other.leader"),
    )
    is_connected = expr(
        "team.is_linked AND other.is_linked"
    ) & _meets_jaccard_threshold("theirs", percent)
    return joined.select("team", "other", is_connected.alias("is_connected"))


def _build_group_pairs(
    members: DataFrame, cluster_pairs: DataFrame, group_shingles: int, save: SaveFn
) -> DataFrame:
    """Return the group pairs that pass the size filter: `queries` from one, `members` and `union` from the other."""
    # Split each cluster by member size using a histogram, so that no task has to sort a whole cluster.
    histogram = (
        members.groupBy("team", "n_shingles")
        .agg(F.sum(greatest("n_shingles", lit(_MIN_WEIGHT))).alias("weight"))
        .join(
            cluster_pairs.selectExpr("explode(array(team, other)) AS team").distinct(),
            "team",
        )
        .withColumn(
            "total", expr("sum(weight) OVER (PARTITION BY team ORDER BY n_shingles)")
        )
    )
    groups = save(
        members.join(prepare_skew_join_lookup(histogram), ["team", "n_shingles"])
        .groupBy(
            "team",
            expr(
                f"(total - 1 - pmod(xxhash64(doc_id), weight)) DIV {group_shingles} AS part"
            ),
        )
        .agg(
            F.min("n_shingles").alias("smallest"),
            F.max("largest_partner").alias("largest_partner"),
            collect_list(struct("doc_id", "shingles")).alias("members"),
        )
        .withColumn("union", sort_array(array_distinct(flatten("members.shingles"))))
    )
    size_bounds = groups.select("team", "part", "smallest", "largest_partner")
    pairs = (
        cluster_pairs.join(size_bounds, "team")
        .join(
            size_bounds.toDF(
                "other", "other_part", "other_smallest", "other_largest_partner"
            ),
            "other",
        )
        .where("team <> other OR part <= other_part")
        .where(
            "smallest <= other_largest_partner AND other_smallest <= largest_partner"
        )
    )
    queries = groups.selectExpr("team", "part", "members AS queries")
    targets = groups.selectExpr(
        "team AS other", "part AS other_part", "members", "`union`"
    )
    joined = pairs.join(queries, ["team", "part"]).join(
        targets, ["other", "other_part"]
    )
    return joined.select("queries", "members", "union")


class _Group(NamedTuple):
    doc_ids: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, members: pa.ListScalar) -> "_Group":
        doc_ids, shingle_lists = members.values.flatten()
        shingles, offsets = flatten_list_array(shingle_lists)
        return cls(
            doc_ids.to_numpy(),
            np.diff(offsets),
            offsets_to_row_indices(offsets),
            shingles.to_numpy(),
        )

    def places_in(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the member index and column index of each shingle found in the sorted `columns`."""
        column_idx = np.searchsorted(columns, self.shingles)
        found = columns.take(column_idx, mode="clip") == self.shingles
        return self.owners[found], column_idx[found]

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.doc_ids), len(columns)), np.float32)
        matrix[self.places_in(columns)] = 1
        return matrix


def _emit_star_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            contract_to_stars(*_search_group(*pair, percent)[:2])
            for pair in zip(*batch.columns)
        ]
        yield pa.record_batch(
            list(contract_to_stars(*map(np.concatenate, zip(*edges)))), ["a", "b"]
        )


def _emit_all_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(*batch.columns):
            yield pa.record_batch(
                list(_search_group(*pair, percent)), ["a", "b", "jaccard"]
            )


def _search_group(
    query_members: pa.ListScalar,
    target_members: pa.ListScalar,
    target_union: pa.ListScalar,
    percent: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both ids and the Jaccard similarity of every match between the queries and a group's members."""
    queries = _Group.of(query_members)
    union = target_union.values.to_numpy()
    doc_idx, union_idx = queries.places_in(union)
    is_candidate = (
        100 * np.bincount(doc_idx, minlength=len(queries.sizes))
        >= percent * queries.sizes
    )
    if not is_candidate.any():
        return queries.doc_ids[:0], queries.doc_ids[:0], np.empty(0)
    targets = _Group.of(target_members)
    shared_shingles = union[np.unique(union_idx[is_candidate[doc_idx]])]
    overlaps = np.zeros((is_candidate.sum(), len(targets.sizes)), np.int64)
    for start in range(0, len(shared_shingles), _COLUMN_BATCH_SIZE):
        columns = shared_shingles[start : start + _COLUMN_BATCH_SIZE]
        overlaps += (
            queries.incidence(columns)[is_candidate] @ targets.incidence(columns).T
        ).astype(np.int64)
    union_sizes = np.add.outer(queries.sizes[is_candidate], targets.sizes) - overlaps
    rows, cols = np.nonzero(100 * overlaps >= percent * union_sizes)
    return (
        queries.doc_ids[is_candidate][rows],
        targets.doc_ids[cols],
        overlaps[rows, cols] / union_sizes[rows, cols],
    )
