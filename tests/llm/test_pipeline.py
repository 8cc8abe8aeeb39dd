"""End-to-end tests that each pipeline stage filters or transforms the expected rows, including edge cases."""

import pytest
from pyspark.sql.functions import col, desc, isnull

import corpus_pipeline
from tests.llm.corpora import documents, to_sorted_tuples
from tillmart.llm.queries import read_table
from tillmart.sources.scratch import materialize


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


@pytest.fixture(scope="module")
def survivors(spark, small_dir):
    return corpus_pipeline.run(spark, small_dir)


def test_retains_most_good_documents_and_removes_duplicates(
    spark, small_dir, survivors
):
    retained_docs = (
        read_table(spark, small_dir, "documents").join(survivors, "doc_id").toPandas()
    )
    labels = read_table(spark, small_dir, "labels").toPandas()
    retention_rate = (
        labels.doc_id.isin(retained_docs.doc_id).groupby(labels.quality).mean()
    )
    assert retention_rate[1] > 0.8 and retention_rate[0] < 0.5
    assert (
        retained_docs.text.is_unique
        and (retained_docs.token_ids.map(len) == retained_docs.n_tokens).all()
    )


def test_each_stage_filters_or_transforms_expected_rows(spark, small_dir, survivors):
    sample_df = read_table(spark, small_dir, "documents")
    high_quality_df = sample_df.join(survivors, "doc_id").join(
        read_table(spark, small_dir, "labels").where("quality = 1"), "doc_id"
    )
    longest_df = high_quality_df.where(~col("text").rlike("[0-9]")).sort(
        desc("n_chars")
    )
    first, second, third = (row.text for row in longest_df.take(3))
    benchmark_text = read_table(spark, small_dir, "benchmark").first().text

    def reverse_words(text):
        return " ".join(text.split()[::-1])

    # The email address is made up for the test.
    pii_row = (1005, f"{reverse_words(third)} jo@example.com")
    injected_rows = [
        (1001, None),
        (1002, ""),
        (1003, f"{first} more"),
        (1004, f"{reverse_words(second)} {benchmark_text}"),
    ]
    injected_rows += [pii_row, pii_row, (None, reverse_words(first))]
    docs = documents(
        spark, [*to_sorted_tuples(sample_df, "doc_id", "text"), *injected_rows]
    )
    results = run_stages(spark, docs, small_dir)
    is_injected = isnull("doc_id") | (col("doc_id") > 1000)
    remaining_ids = {
        name: [row[0] for row in to_sorted_tuples(df.where(is_injected), "doc_id")]
        for name, df in results.items()
    }
    assert remaining_ids == {
        "quality": [1003, 1004, 1005, 1005, None],
        "near_duplicates": [1004, 1005, None],
        "decontamination": [1005, None],
        "pseudonyms": [1005, None],
        "tokens": [1005, None],
    }
    assert all(
        df.columns == docs.columns for name, df in results.items() if name != "tokens"
    )
    assert results["pseudonyms"].where(col("text").contains("example.com")).isEmpty()


def test_handles_empty_input(spark, small_dir):
    assert all(
        df.isEmpty()
        for df in run_stages(spark, documents(spark, []), small_dir).values()
    )


def test_unlabelled_null_empty_and_very_long_texts_pass_through(spark, small_dir):
    docs = documents(spark, [(-1, None), (-2, ""), (-3, "word " * 300_000)])
    encoded_df = run_stages(spark, docs, small_dir)["tokens"]
    assert to_sorted_tuples(encoded_df, "doc_id", "n_tokens") == [
        (-1, 0),
        (-2, 0),
        (-3, 300_000),
    ]
