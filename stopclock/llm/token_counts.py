"""Count tokens per document section or field.

Encoding sections separately would count tokens that the model never sees. Instead, each document is
encoded once in full, and the character spans of its tokens are joined with those of its sections.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, split

from stopclock.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_list_array,
    concat_ranges,
    offsets_to_row_indices,
    slice_batches,
    to_byte_buffer,
)
from stopclock.llm.tokenizer import BroadcastTokenizer

ALLOCATION_RULES = ("most", "first", "last")

_TOKEN_COUNT_SCHEMA = """doc_id long, section long, char_start long, char_end long, doc_tokens long,
    n_tokens long, n_crossing long, token_share double"""


def split_sentences(text: Column | str) -> Column:
    """Split text after each newline and after the space that follows '.', '!' or '?'."""
    return split(text, r"(?<=[.!?] |\n)(?!\z)")


def count_section_tokens(
    documents: DataFrame, sections: Column, tokenizer_path: str, rule: str = "most"
) -> DataFrame:
    """Return token counts with one row per document and zero-based `section`.

    `sections` is an array of strings that concatenate to the document text. `rule` assigns a token that
    crosses a boundary to the section with "most" of its characters (the earlier one on a tie), or to the
    section of its "first" or "last" character, so `n_tokens` sums to `doc_tokens`. `n_crossing` counts
    the tokens assigned by the rule, and `token_share` is the token count with crossing tokens prorated
    by character overlap instead. `char_start` and `char_end` are code point offsets.

    Null sections are treated as empty and have no tokens. A document without sections gets one empty
    section, and long documents are never truncated. Each row is counted independently, even if its id
    is null or duplicated. Empty input produces empty output.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    tokenizer = BroadcastTokenizer(
        documents.sparkSession, tokenizer_path, with_spans=True
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "sections"):
            section_texts, section_offsets = flatten_list_array(batch["sections"])
            data, byte_offsets = to_byte_buffer(section_texts)
            encoded = tokenizer.encode(
                to_binary_array(data, byte_offsets[section_offsets])
            )
            char_offsets = lengths_to_offsets(
                pc.fill_null(pc.utf8_length(section_texts), 0).to_numpy()
            )
            doc_indices = offsets_to_row_indices(section_offsets)
            first_sections = section_offsets[doc_indices]
            section_columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "section": np.arange(len(section_texts)) - first_sections,
                "char_start": char_offsets[:-1] - char_offsets[first_sections],
                "char_end": char_offsets[1:] - char_offsets[first_sections],
                "doc_tokens": np.diff(encoded.bounds)[doc_indices],
            }
            yield pa.record_batch(
                section_columns | _allocate_tokens(encoded.spans, char_offsets, rule)
            )

    sections_df = documents.select(
        col("doc_id").cast("long").alias("doc_id"), sections.alias("sections")
    )
    return sections_df.mapInArrow(
        lambda batches: count_tokens(map(_fill_empty_sections, batches)),
        _TOKEN_COUNT_SCHEMA,
    )


def count_field_tokens(
    documents: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n",
    rule: str = "most",
) -> DataFrame:
    """Run `count_section_tokens` with one section per column, adding the column name as `field`.

    Each separator counts toward the preceding field. A null field is treated as empty and has no separator.
    """
    field_texts = [
        concat(col(name).cast("string"), lit(separator)) for name in fields[:-1]
    ]
    counts = count_section_tokens(
        documents,
        array(*field_texts, col(fields[-1]).cast("string")),
        tokenizer_path,
        rule,
    )
    return counts.withColumn("field", lit(list(fields))[col("section").cast("int")])


def _fill_empty_sections(batch: pa.RecordBatch) -> pa.RecordBatch:
    sections = batch["sections"]
    has_sections = pc.fill_null(pc.greater(pc.list_value_length(sections), 0), False)
    return batch.set_column(
        1,
        "sections",
        pc.if_else(has_sections, sections, pa.scalar([""], sections.type)),
    )


def _allocate_tokens(
    spans: np.ndarray, char_offsets: np.ndarray, rule: str
) -> dict[str, np.ndarray]:
    """Join token spans to the sections delimited by `char_offsets` and return per-section counts."""
    num_sections = len(char_offsets) - 1
    first_sections = np.searchsorted(char_offsets, spans[:, 0], "right") - 1
    is_crossing = spans[:, 1] > char_offsets[first_sections + 1]
    contained_counts = np.bincount(first_sections[~is_crossing], minlength=num_sections)

    (starts, ends), first_sections = spans[is_crossing].T, first_sections[is_crossing]
    last_sections = np.searchsorted(char_offsets, ends - 1, "right") - 1
    pair_offsets = lengths_to_offsets(last_sections - first_sections + 1)
    tokens = offsets_to_row_indices(pair_offsets)
    sections = concat_ranges(first_sections, last_sections - first_sections + 1)
    overlaps = np.minimum(ends[tokens], char_offsets[sections + 1]) - np.maximum(
        starts[tokens], char_offsets[sections]
    )
    max_overlap_sections = sections[np.lexsort((-overlaps, tokens))[pair_offsets[:-1]]]

    crossing_counts = np.bincount(
        {"most": max_overlap_sections, "first": first_sections, "last": last_sections}[
            rule
        ],
        minlength=num_sections,
    )
    shares = np.bincount(sections, overlaps / (ends - starts)[tokens], num_sections)
    return {
        "n_tokens": contained_counts + crossing_counts,
        "n_crossing": crossing_counts,
        "token_share": (contained_counts + shares).astype(float),
    }
