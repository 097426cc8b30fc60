"""Stages of the corpus pipeline on rows with missing and repeated ids.

All texts are made up for these tests.
"""

from __future__ import annotations

import corpus_pipeline


def test_rows_are_kept_whatever_their_ids(spark, scratch_dir):
    english = "the other thing that they were thinking of was with them and then "
    item = "a benchmark item that is long enough to be found in any of the documents"
    rows = [
        (1, english * 3 + "first"),
        (1, english * 3 + "first"),  # a repeated row
        (2, english * 3 + "first"),  # a copy
        (2, "what this house has had since the night " * 4),  # another text of the same id
        (None, "when she should have been there for the morning " * 4),
        (None, "and there is " + item + " in this text of the other"),
    ]
    docs = spark.createDataFrame([(*row, "en", "a.example") for row in rows], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for stage in (
        corpus_pipeline.known_language,
        corpus_pipeline.distinct_texts,
        corpus_pipeline.no_near_copies,
        corpus_pipeline.no_benchmark_items,
    ):
        docs = stage(spark, docs, scratch_dir)
    assert sorted((row.doc_id or 0, row.text) for row in docs.collect()) == sorted(
        (i or 0, text) for i, text in (rows[0], rows[3], rows[4])
    )
