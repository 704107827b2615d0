"""Test that each pipeline stage affects only the documents it targets.

The toxic term and the credential in this file are made up for the test.
"""

import struct
import zlib

import pytest

import corpus_pipeline
from stallbook.llm.corpus import read_table
from stallbook.llm.queries import sequence_layout
from stallbook.sources.scratch import materialize
from tests.llm.corpora import (
    to_multiset,
    replace_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_TEXT = generate_text("benchmark", 30)
LABELLED_DOCS = [
    (100 + n, f"{generate_text(100 + n, 30)} {'gronk' * (n % 4 == 0)}")
    for n in range(200)
]
INJECTED_DOCS = [
    (20, generate_text(20, 200)),
    (21, replace_words(generate_text(20, 200), [100])),
    (22, f"{generate_text(22, 50)} {replace_words(BENCHMARK_TEXT, [5, 15, 25])}"),
    (23, f"{generate_text(23, 50)} password=q8Zr2LmX0vB7"),
]


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(documents: list[tuple]) -> str:
        tables = {
            "documents": make_documents_df(spark, documents),
            "benchmark": spark.sql(f"select 1L as item_id, '{BENCHMARK_TEXT}' as text"),
            "labels": spark.range(100, 300).selectExpr(
                "id as doc_id", "cast(id % 4 = 0 as int) as toxic"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_changes_only_targeted_documents(spark, corpus):
    corpus_dir = corpus(make_edge_case_rows() + LABELLED_DOCS + INJECTED_DOCS)
    docs, changed_ids = read_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        changed_ids[name] = sorted(
            row[0] for row in (to_multiset(input_docs) - to_multiset(docs)).elements()
        )
    assert changed_ids == {
        "toxicity": list(range(100, 300, 4)),
        "near_duplicates": [2, 8, 21],
        "decontamination": [22],
        "secrets": [23],
    }
    assert docs.filter("doc_id = 23").first().text.endswith("password=[SECRET]")
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert to_multiset(pieces.filter("piece = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )


def test_pack_sequences_returns_token_ids_for_every_piece(spark, odd_docs):
    pieces = corpus_pipeline.pack_sequences(spark, odd_docs, "").collect()
    assert all(
        zlib.crc32(struct.pack(f"<{row.length}i", *row.ids)) == row.ids_crc32
        for row in pieces
    )
    assert to_multiset(row[:-1] for row in pieces) == to_multiset(
        sequence_layout(odd_docs)
    )


def test_pipeline_handles_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).isEmpty()
