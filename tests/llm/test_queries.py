"""Tests for the built-in corpus queries against their reference SQL, and for each pipeline stage."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from stopclock.llm import queries
from stopclock.scratch import stash
from tests.comparison import assert_same_rows
from tests.llm.texts import changed, documents, make_noisy_text, make_prose

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    "name", ["deduplicated_passages", "near_duplicate_groups", "exact_neighbours"]
)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(queries.get_reference_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


@pytest.fixture(scope="module")
def labelled_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("labelled")
    rows = [
        (n, make_prose(n, 200) if n % 3 else make_noisy_text(n, 200), "web")
        for n in range(120)
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    spark.range(120).selectExpr(
        "id AS doc_id", "int(id % 3 > 0) AS quality"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, labelled_dir):
    clean_texts = {n: make_prose(n, 200) for n in range(1000, 1040)}
    passage = " ".join(clean_texts[1000].split()[:60])
    rows = [(n, text, "big" if n % 8 else None) for n, text in clean_texts.items()]
    dirty_texts = [
        make_noisy_text(1, 200),
        None,
        "",
        clean_texts[1001],
        changed(clean_texts[1002], 0.005, 1),
        f"{make_prose(2, 150)} x {passage}",
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            rows[5],
            *((2000 + n, text, "big") for n, text in enumerate(dirty_texts)),
        ],
        SCHEMA,
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stash(stage(spark, docs_df, labelled_dir))
        assert name == "packing" or result_df.columns == docs_df.columns
        results[name], docs_df = result_df.collect(), result_df

    def count_doc_ids(stage_name):
        return Counter(row.doc_id for row in results[stage_name])

    assert count_doc_ids("quality") == Counter([*clean_texts, 1005, 2003, 2004, 2005])
    assert count_doc_ids("near_duplicates") == Counter([*clean_texts, 2005])
    assert {
        row.doc_id: row.text for row in results["repeated_passages"]
    } == clean_texts | {2005: f"{make_prose(2, 150)} x "}
    assert Counter(row.source for row in results["mixing"]) == {"big": 31, None: 10}
    assert {row.score for row in results["mixing"]} == {"score"}
    assert Counter(
        row.doc_id for row in results["packing"] if row.start == 0
    ) == count_doc_ids("mixing")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
