"""The whole pipeline over the smallest tables, stage by stage."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    folder, path = data_dir("sf0.001"), str(tmp_path_factory.mktemp("stages"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = [docs]
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
        found.append(docs)
    return found


def test_stages_keep_columns_and_take_effect(outputs):
    raw, good, single, clean, mixed, tokens = outputs
    for docs in outputs[1:5]:
        assert docs.columns == raw.columns
    assert tokens.count() == mixed.count() > 0
    assert raw.count() > good.count() > single.count() == clean.count()
    texts = [r.text for r in single.collect()]
    assert len(set(texts)) == len(texts)
    assert not any("@" in r.text and "example" in r.text for r in clean.select("text").collect())
    assert max(Counter(r.doc_id for r in mixed.select("doc_id").collect()).values()) <= 2


def test_run_gives_the_same_tokens(spark, outputs):
    again = run(spark, data_dir("sf0.001"))
    rows = lambda df: Counter((r.doc_id, tuple(r.token_ids)) for r in df.collect())
    assert rows(again) == rows(outputs[-1])
