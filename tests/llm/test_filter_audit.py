"""The audit against filtering the rows anew for every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tallyframe.llm.filter_audit import audit_documents

LABELS = "doc_id long, quality int, toxic int"


def failures(rows):
    """Per row the letters of the filters that it fails."""
    found = []
    for doc, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        bad = {"A"} if len(words) < 50 else set()
        bad |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        bad |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
        bad |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        bad |= {"E"} if any((other[1] or "") == text and (doc is None and other[0] is not None or None not in (doc, other[0]) and other[0] < doc)
                            for other in rows) else set()
        found.append(bad)
    return found


def plain(rows, labels):
    """One set of figures for each part, order and step, by filtering again and again."""
    bad, want = failures(rows), {}
    for part in {r[2] or "" for r in rows}:
        own = [(r, b) for r, b in zip(rows, bad) if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r, b in left if name in b]
                fails = sum(name in b for _, b in own)
                left = [(r, b) for r, b in left if name not in b]
                removed_by[name] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), sum(b == {name} for _, b in own),
                                                   sum(labels.get(r[0], (0, 0))[0] == 1 for r in gone),
                                                   sum(labels.get(r[0], (0, 0))[1] == 1 for r in gone)]
        for (p, order, step), figures in want.items():
            if p == part:
                figures.append(removed_by[order[step - 1]])
    return want


def test_every_order_equals_filtering_anew(spark, documents):
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["one", "two", "Three", "four", "FIVE", "six%"] if k % 3 else [f"w{i}" for i in range(90)])
                      for _ in range(draw.choice([0, 10, 60, 80]))) for k in range(60)] + [None, "", "\t \n", "É" * 60]
    rows = [(i, draw.choice(texts), draw.choice(["web", "books", None, ""])) for i in range(300)]
    rows += [rows[0], rows[0], (None, texts[1], "web"), (None, texts[1], "web")]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 300, 2)}
    table = documents([(r[0], r[1], r[2]) for r in rows])
    got = audit_documents(table, spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == plain(rows, labels)
    assert len(got) == 3 * 600


def test_empty_table_and_no_labels(spark, documents):
    none = spark.createDataFrame([], LABELS)
    assert audit_documents(documents([]), none).count() == 0
    rows = audit_documents(documents([(1, "a")]), none).where("filter_order = 'ABCDE'").orderBy("step").collect()
    assert [r.removed for r in rows] == [1, 0, 0, 0, 0] and {r.good_lost for r in rows} == {0}
