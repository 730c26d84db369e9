"""Long and broken texts, equal vectors, and input columns named like inner ones. All texts are made up."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from tallyframe.llm import mixing, personal_data, site_quality
from tallyframe.llm.posting_lists import _top, nearest

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), list(PATTERNS).index(kind), m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_spans_equal_those_of_the_plain_patterns():
    draw = random.Random(1)
    parts = ["@", ".", " ", "-", "+", "(", "1", "25", "255", "0", "a", "b-c", "é", "4111 1111 1111 1111", "10.0.0.1", "x@y.org", "+1 (555) 010-9999"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(1, 14)))
        assert [tuple(s) for s in personal_data.pattern_spans(text)] == plain(text), text


@pytest.mark.parametrize("text", ["1.2.3." + "0" * 5000 + "1", "7" * 1_000_000, "1" + "漢" * 300_000 + "x", "1." * 200_000, "a@" * 200_000])
def test_long_texts_take_little_time(text):
    start = time.monotonic()
    personal_data.tokens(text, personal_data.pattern_spans(text))
    assert time.monotonic() - start < 20


def test_ties_go_to_the_smaller_ids(spark):
    point, ids = np.array([[1.0, 0.1, 0.3]]), np.arange(200)[::-1].copy()
    assert sorted(_top(point, np.repeat(point, 200, axis=0), ids, 20)[1]) == list(range(20))
    rows = [(i, [1.0, 0.1, 0.3]) for i in range(200)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id = 0", k=20).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(i, i) for i in range(1, 21)]


def test_input_columns_named_like_inner_ones_stay(documents):
    names = ["_n", "_words", "_good", "_size", "_bucket", "_times", "_copy", "_row", "_host", "_body"]
    docs = documents([(i, f"some words of text {i}", "web") for i in range(40)]).selectExpr("*", *[f"doc_id as {n}" for n in names])
    model = site_quality.QualityModel(np.ones(len(site_quality.FEATURES) + 1))
    for result in (mixing.mixed_documents(docs), site_quality.assess(docs, model)):
        rows = result.collect()
        assert rows and result.columns[:len(docs.columns)] == docs.columns
        assert all(r[n] == r.doc_id for r in rows for n in names)
