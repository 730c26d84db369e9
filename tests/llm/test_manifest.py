"""Hash trees against a plain one built in a loop."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = ["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS]
    return h(*values)


def climb(nodes):
    """The root above the nodes, and for each of them its siblings on the way."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            way += [nodes[i ^ 1]] if i ^ 1 < len(nodes) else []
        nodes, at = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], ways


def plain(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for g in order:
        rows_here = sorted(groups[g], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees.append((rows_here, *climb([leaf(r) for r in rows_here])))
    root, above = climb([t[1] for t in trees])
    return root, sorted((str(r["doc_id"]), leaf(r), subroot, h(*way, *up))
                        for (members, subroot, ways), up in zip(trees, above) for r, way in zip(members, ways))


def rows_of(counts):
    made, key = [], 0
    for lang, n in counts.items():
        for _ in range(n):
            key += 7
            made.append((key * 31 % 100_003, f"text {key} ü", lang, None if key % 5 else "web", key if key % 3 else None, "x"))
    return made


@pytest.mark.parametrize("counts", [{"en": 1}, {"en": 2, None: 1}, {"en": 2500, "ä": 1024, None: 1025, "de": 1, "": 3},
                                    {f"l{i}": 2 for i in range(1030)}])
def test_proofs_equal_those_of_a_plain_tree(spark, counts):
    rows = rows_of(counts)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    built = manifest.build(table, COLUMNS, keep=("row",))
    beside = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    got = built.proofs().select("row.*", "leaf", "subroot", "root", F.sha2(beside, 256).alias("way"),
                                manifest.folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
                                manifest.folded_root(F.lit(h("other")), F.col("proof")).alias("other")).collect()
    root, want = plain([dict(zip(SCHEMA.replace(" string", "").replace(" long", "").split(", "), r)) for r in rows])
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.way) for r in got) == want
    assert {r.root for r in got} == {r.folded for r in got} == {built.root} == {root}
    assert root not in {r.other for r in got} and {r.row for r in got} == {"x"}


def test_repeated_rows_missing_keys_and_empty_table(spark):
    rows = [(1, "a", "en", "web", 1, "x")] * 3 + [(None, None, None, None, None, None)] * 2 + [(1, "b", "en", "web", 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    built = manifest.build(table, COLUMNS)
    names = SCHEMA.replace(" string", "").replace(" long", "").split(", ")
    assert built.root == plain([dict(zip(names, r)) for r in rows])[0]
    assert built.root == manifest.build(table.orderBy(F.desc("text")), COLUMNS).root
    proofs = built.proofs().collect()
    assert len(proofs) == 6 and [r.row.doc_id for r in proofs].count(None) == 2
    none = manifest.build(table.limit(0), COLUMNS)
    assert none.root is None and none.proofs().count() == 0
