"""The corpus pipeline, stage by stage, on the smallest tables and on empty input."""

from __future__ import annotations

import corpus_pipeline
import pytest


@pytest.mark.parametrize("rows", [None, 0])
def test_stages_keep_the_columns_of_documents(spark, tmp_dir, smallest_dir, rows):
    folder = smallest_dir
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs if rows is None else docs.limit(rows)
    columns, counts = docs.columns, [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_dir}/{i}")
        docs = spark.read.parquet(f"{tmp_dir}/{i}")
        counts.append(docs.count())
        assert docs.columns == columns or name == "encoding"
    assert counts[1] <= counts[0] and counts[2] <= counts[1] and counts[3] == counts[2] and counts[5] == counts[4]
    assert docs.where("n_tokens <> size(ids)").count() == 0
