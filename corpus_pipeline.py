"""Pipeline that turns raw documents into training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing `documents.parquet`
and `labels.parquet`. Every stage except the last returns exactly the columns of `docs`, including any
extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stopclock.llm.corpus import dropping_shuffle_files
from stopclock.llm.jaccard_join import remove_near_duplicates
from stopclock.llm.mixing import mix_sources
from stopclock.llm.packing import pack_sequences
from stopclock.llm.quality import fit_quality, filter_by_quality_score
from stopclock.llm.queries import (
    WORD_END_ID,
    WORD_VOCABULARY,
    read_corpus_table,
    read_training_labels,
)
from stopclock.llm.substring_dedup import deduplicate_substrings
from stopclock.llm.tokenizer import resolve_tokenizer_path
from stopclock.scratch import stash, workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the compression classifier, dropping null and empty texts.

    The classifier is trained on the labelled documents in `sf_dir`, so each row's result depends only on its text.
    """
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return filter_by_quality_score(
        docs, fit_quality(training_docs, read_training_labels(spark, sf_dir, "quality"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Rows with a null id or no words are kept."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated passages of 20 or more words, and recompute `n_chars` if present.

    A row is dropped only if this removes all of its words.
    """
    deduped = (
        deduplicate_substrings(docs)
        .where("n_removed = 0 OR n_removed < n_words")
        .select("document.*")
    )
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones up to 2x. Null counts as a source."""
    return mix_sources(docs).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including null texts and duplicates, into token id sequences with power-of-two lengths."""
    return pack_sequences(docs, resolve_tokenizer_path(WORD_VOCABULARY), WORD_END_ID)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as save, dropping_shuffle_files(spark):
        for _, stage in upstream_stages:
            docs = save(stage(spark, docs, sf_dir))
        return stash(final_stage(spark, docs, sf_dir))
