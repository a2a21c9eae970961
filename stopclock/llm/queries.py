"""Predefined corpus queries. Each takes (spark, data_dir) and applies one operator to a whole table.

`data_dir` contains `documents.parquet` (doc_id, text, source), `labels.parquet` (doc_id, quality, toxic)
and `embeddings.parquet` (vec_id, embedding). TOKENIZER_DIR points to the folder of vocabulary files.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from stopclock.llm.approximate_search import approximate_top_k
from stopclock.llm.exact_search import exact_top_k
from stopclock.llm.jaccard_join import cluster_near_duplicates
from stopclock.llm.mixing import mix_sources
from stopclock.llm.packing import pack_sequences
from stopclock.llm.quality import fit_quality, score_quality
from stopclock.llm.substring_dedup import deduplicate_substrings
from stopclock.llm.token_counts import count_section_tokens, split_sentences
from stopclock.llm.token_files import read_token_files, write_token_files
from stopclock.llm.tokenizer import resolve_tokenizer_path
from stopclock.llm.toxicity import score_toxicity
from stopclock.scratch import create_scratch_folder
from stopclock.sources.inputs import repartition_if_small

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1

# Maps each label to (number of folds, fold held out from training).
_HELD_OUT_FOLD = {"quality": (3, 1), "toxic": (5, 0)}


def get_reference_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL for the named query, used to validate it on small datasets."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the documents, labels or embeddings table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out(label: str) -> Column:
    """Return whether a row's `doc_id` is in the held-out evaluation fold for this label."""
    num_folds, fold = _HELD_OUT_FOLD[label]
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Read the (doc_id, label) training rows for 'quality' or 'toxic', excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(~is_held_out(label)).select("doc_id", col(label).alias("label"))


def _prediction_columns(label: str) -> list[Column | str]:
    predicted = (col("score") >= 0.5).cast("int")
    return [
        "doc_id",
        is_held_out(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return their offsets, token counts and checksums."""
    folder = create_scratch_folder(spark, "tokens").path
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents, folder, resolve_tokenizer_path(BYTE_VOCABULARY), BYTE_END_ID
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed segments of all documents, with checksums. Each starts at offset 0 of its sequence."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_sequences(
        documents, resolve_tokenizer_path(WORD_VOCABULARY), WORD_END_ID
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, number of duplicate words removed and a digest of the remaining words."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(coalesce("document.text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicate_substrings(documents).select(
        "document.doc_id", "n_words", "n_removed", digest
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours of every 50th vector by integer inner product, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every 20th vector by inner product, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality, holding out a third of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_training_labels(spark, data_dir, "quality"))
    return score_quality(documents, model).select(_prediction_columns("quality"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic, with supporting evidence, holding out a fifth of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(documents, read_training_labels(spark, data_dir, "toxic"))
    return scores.select(*_prediction_columns("toxic"), "terms", "evidence")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with near-uniform source weights, returning one row per document draw."""
    samples = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return samples.select(
        "document.doc_id",
        "document.source",
        "n_tokens",
        "epoch",
        "position",
        "weight",
        "exponent",
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per sentence, tokenizing each document as a whole."""
    documents = repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    return count_section_tokens(
        documents, split_sentences("text"), resolve_tokenizer_path(BYTE_VOCABULARY)
    )
