"""Learned operators: accuracy on documents held out, and defined results for odd rows. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import personal_data, posting_lists, site_quality, toxicity

WORDS = [f"{a}{b}" for a in "ba de fi go lu me no pu ra ti".split() for b in "ban der fil gon lum".split()]


def corpus(pick, toxic=("grumwit", "snarfling", "blorkhead")):
    rows, labels = [], []
    for i in range(900):
        words, bad, junk = pick.choices(WORDS, k=pick.randrange(15, 80)), i % 6 == 0, i % 5 == 1
        if bad:
            for _ in range(4):
                words.insert(pick.randrange(len(words)), pick.choice(toxic) + pick.choice(["", "s", "ly", "est"]))
        if junk:
            words = [f"{w}{pick.choice(['###', '$$$', '%%%'])}" for w in words]
        rows.append((i, " ".join(words), f"s{i % 4}"))
        labels.append((i, int(not junk), int(bad)))
    return rows, labels


@pytest.fixture
def learned(spark, documents):
    rows, labels = corpus(random.Random(1))
    return documents(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_documents(learned, documents):
    docs, labels = learned
    model = toxicity.train(docs, labels.where("doc_id % 5 > 0"))
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    truth = {r.doc_id: r.toxic for r in labels.where("doc_id % 5 = 0").collect()}
    assert sum((found[i].score >= 0.7) == bool(t) for i, t in truth.items()) >= 0.97 * len(truth)
    text = {r.doc_id: r.text for r in docs.collect()}
    assert all(text[0][s.start:s.end].startswith(("grum", "snar", "blor")) for s in found[0].spans) and found[0].spans
    odd = toxicity.score(documents([(1, None), (2, ""), (3, "é grumwits grumwitly"), (None, "x" * 500_000)]), model).collect()
    assert [len(r.spans) for r in odd] == [0, 0, 2, 0] and [s.start for s in odd[2].spans] == [2, 11]


def test_without_labels_everything_is_alike(learned):
    docs, labels = learned
    model = toxicity.train(docs, labels.limit(0))
    assert {(r.score < 0.7, len(r.spans)) for r in toxicity.score(docs, model).collect()} == {(True, 0)}
    quality = site_quality.assess(docs, site_quality.train(docs, labels.limit(0)))
    assert quality.count() == 900


def test_quality_on_held_out_documents(learned, documents):
    docs, labels = learned
    model = site_quality.train(docs, labels.where("doc_id % 3 > 0"))
    found = site_quality.assess(docs.withColumnRenamed("n_chars", "score"), model)
    assert found.columns == ["doc_id", "text", "lang", "source", "text_score", "site_score", "score", "kept"]
    joined = found.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert sum(r.kept == bool(r.quality) for r in joined) >= 0.97 * len(joined)
    assert site_quality.assess(documents([(1, None, None), (1, None, None)]), model).count() == 2
    assert site_quality.assess(documents([]), model).count() == 0


def test_sparse_sites_follow_the_others(documents, spark):
    """A site with one text moves its odds less than a site with many of the same kind."""
    rows, labels = corpus(random.Random(2))
    rows = [(i, t, "bad" if "#" in t or "$" in t or "%" in t else "good") for i, t, _ in rows]
    rows += [(2000, rows[2][1], "bad"), (2001, rows[2][1], "new"), (2002, rows[2][1], "good")]
    docs = documents(rows)
    model = site_quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    site = {r.doc_id: r.site_score for r in site_quality.assess(docs, model).where("doc_id >= 2000").collect()}
    assert site[2000] < site[2001] < site[2002]


def test_personal_data(documents):
    texts = ["write to jo.doe+x@mail.example.org. or a@b", "at 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5",
             "card 4539 1488 0343 6467 or 45391488034364680000", "call +1 (212) 555-0187 now", None, "", "é +44 20 7946 0958"]
    many = [(i, texts[i % 7]) for i in range(700)]
    both = "call +1 (212) 555-0187 4539148803436467 now"    # reads as one number of 27 digits
    many += [(1000 + i, "pay by 4539148803436467 today") for i in range(50)] + [(2000, both)]
    docs = documents(many)
    field = personal_data.learn(docs)
    found = {r.doc_id: r for r in personal_data.find(docs, field).collect()}
    spans = lambda i, name="base": [(s.kind, s.start, s.end) for s in found[i][name]]
    assert spans(0) == [("email", 9, 34)] and spans(1) == [("ip", 3, 11), ("ip", 30, 37)]
    assert spans(2) == [("card", 5, 24)] and spans(3) == [("phone", 5, 22)] and spans(6) == [("phone", 2, 18)]
    assert spans(4) == spans(5) == spans(2000) == []
    assert ("card", 23, 39) in spans(2000, "spans") and ("phone", 5, 22) in spans(2000, "spans")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, field).collect()}
    assert clean[0] == "write to <email>. or a@b" and clean[4] is None and clean[2000] == "call <phone> <card> now"


def test_nearest_vectors(spark):
    pick = random.Random(3)
    rows = [(i, [pick.gauss(0, 1) for _ in range(8)]) for i in range(3000)]
    rows += [(5000 + i, rows[0][1]) for i in range(60)]
    odd = [(9000, None), (9020, [0.0] * 8), (9040, [1.0, None] + [0.0] * 6), (9060, [float("nan")] * 8), (9080, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<double>")
    found = posting_lists.nearest(table, "vec_id % 20 = 0", k=20).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    queries = [r for r in rows if r[0] % 20 == 0]
    assert set(by_query) == {q for q, _ in queries}
    hits = 0
    for q, vector in queries:
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in rows if i != q)[:20]
        hits += len({i for _, i in scores} & {i for i, _ in by_query[q]})
        assert len(by_query[q]) == 20 and [s for _, s in by_query[q]] == sorted((s for _, s in by_query[q]), reverse=True)
    assert hits >= 0.95 * 20 * len(queries)
    few = posting_lists.nearest(table.where("vec_id in (0, 1, 2)"), "vec_id = 0", k=20).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert posting_lists.nearest(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_nearest_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "LIST_SIZE", 32)      # 940 lists
    vectors = np.random.default_rng(5).normal(size=(30_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = posting_lists.nearest(table, "vec_id % 60 = 0", k=20).toPandas().groupby("query_id")["vec_id"].agg(set)
    scores = vectors[::60] @ vectors.T
    scores[np.arange(500), np.arange(0, 30_000, 60)] = -2
    true = np.argsort(-scores, axis=1)[:, :20]
    assert len(found) == 500 and sum(len(found[60 * i] & set(row)) for i, row in enumerate(true)) >= 0.98 * 20 * 500
