"""The corpus pipeline: each stage's decisions take effect, and odd tables pass through."""

from __future__ import annotations

import pytest
from helpers import table_dir

import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages(spark, name):
    source = table_dir(name)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    out = corpus_pipeline.run(spark, source)
    assert out.columns == [*docs.columns, "pieces", "restored"]
    assert 0.5 * docs.count() < out.count() < docs.count()
    texts = [r.text for r in out.where("length(text) > 0").collect()]
    assert len(set(texts)) == len(texts)
    items = [r.text for r in spark.read.parquet(f"{source}/benchmark.parquet").where("length(text) > 0").collect()]
    assert not any(item in text for text in texts for item in items)
    assert out.where("not restored").count() == 0
