"""Tests that the built-in queries and the pipeline account for every document in a realistic corpus."""

import corpus_pipeline
from stallbook.llm import queries
from stallbook.llm.corpus import read_table
from tests.llm.corpora import to_multiset

PER_DOCUMENT_CHECKS = {
    queries.document_shards: "shard between 0 and 23",
    queries.document_components: "component_id <= doc_id",
    queries.document_licenses: "(license is null) = (licenses = '')",
    queries.document_contamination: "contaminated = (n_items > 0)",
    queries.document_packing: "piece = 0 and offset + length <= 1024",
}


def test_queries_return_one_valid_row_per_document(spark, sample, for_each):
    expected_ids = to_multiset(read_table(spark, sample, "documents").select("doc_id"))

    def check_query(query) -> None:
        assert (
            to_multiset(
                query(spark, sample).filter(PER_DOCUMENT_CHECKS[query]).select("doc_id")
            )
            == expected_ids
        )

    for_each(PER_DOCUMENT_CHECKS, check_query)


def test_pipeline_deduplicates_and_decontaminates_while_retaining_most_documents(
    spark, sample
):
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, sample).select("doc_id").collect()
    }
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    benchmark_items = [
        row.text for row in read_table(spark, sample, "benchmark").collect()
    ]
    assert (
        0.6 * len(texts)
        < len(retained_ids)
        == len({texts[doc_id] for doc_id in retained_ids})
    )
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    assert contaminated_ids and not contaminated_ids & retained_ids
