"""Measures against a direct count in Python, and the verdicts of clear cases."""

from __future__ import annotations

import re
from collections import Counter

from tallyframe.llm.quality_rules import judge

PROSE = ("The committee met in the old hall and talked about the plan for a new bridge. "
         "It was clear that the river is wide here and that the cost would be high for all.")
TEXTS = [
    PROSE, PROSE.upper(), None, "", " \t\r\n", "one", "a b c d e f g h " * 5,
    "same line\nsame line\n\n \nother", "x #$% | <tag> & *", PROSE + "\n" + PROSE, "é漢字    x",
    "w1 w2 w3 w4 w5 w6 w7 w8 x w1 w2 w3 w4 w5 w6 w7 w8 w9",
]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_direct_count(documents):
    rows = judge(documents(list(enumerate(TEXTS)))).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_verdicts(documents):
    kept = {r.doc_id: r.kept for r in judge(documents(list(enumerate(TEXTS)))).collect()}
    assert kept[0] and not any(kept[i] for i in (1, 2, 3, 4, 5, 6, 9))


def test_stop_words_only_in_languages_with_a_list(documents):
    from pyspark.sql import functions as F
    russian = ("Старая мельница у реки была продана в пятницу после долгого спора двух семей, которые управляли ею почти "
               "целый век, и новый хозяин хочет открыть в ней небольшой музей.")
    langs = ["ru", "en", "en-GB", "est", None]
    table = documents([(i, russian) for i in range(5)]).withColumn("lang", F.element_at(F.array(*map(F.lit, langs)), F.col("doc_id").cast("int") + 1))
    broken = {r.doc_id: (r.kept, r.broken_rules) for r in judge(table).collect()}
    assert [broken[i][0] for i in range(5)] == [True, False, False, True, True] and broken[1][1] == ["stop_words"]


def test_empty_table_repeats_and_extra_columns(documents):
    from pyspark.sql import functions as F
    assert judge(documents([])).count() == 0
    twice = documents([(1, PROSE), (1, PROSE), (None, PROSE)]).withColumn("n_words", F.lit("x")).withColumn("_words", F.lit(1))
    assert [r.kept for r in judge(twice).collect()] == [True] * 3
