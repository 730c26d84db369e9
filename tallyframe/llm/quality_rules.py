"""Rule-based text quality: one table of thresholds compiled into one projection.

Every measure of a text is a Spark expression, and every rule is a range for
one measure, so judging a text needs no user function and no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.sampling import computed_once

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# Frequent short function words of these languages: English, German, French and Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the be to of and that have with is are was for in on it this by from as or "
    "der die das und ist nicht mit ein eine zu den von im sich auf für dem "
    "le la les de des et un une que qui dans pour sur du est au par "
    "el los las y en con por se del al una es su para"
).split()


class Rule(NamedTuple):
    """A text passes when ``low <= measure <= high``; a missing bound is open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Shares are of the text's words, except those of lines, which are of its lines.
RULES = (
    Rule("mean_word_length", "mean_word_length", 2, 14),
    Rule("symbols", "symbol_share", None, 0.25),
    Rule("stop_words", "stop_word_share", 0.02, None),
    Rule("repeated_lines", "repeated_line_share", None, 0.5),
    Rule("unfinished_lines", "ellipsis_line_share", None, 0.5),
)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _repeated_window_words(words: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words within a window of eight that the text holds twice or more.

    Windows are compared by a 64-bit hash. Only texts with a repeated window
    sort their windows; the positions of the repeated ones then give the
    covered words, each counted once.
    """
    window = F.transform(
        F.sequence(F.lit(0), F.col("n_words") - WINDOW),
        lambda i: F.xxhash64(*[F.col("_hashes")[i + k] for k in range(WINDOW)]))
    hashed = (words
              .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
              .withColumn("_windows", F.when(F.col("n_words") >= WINDOW, window)))
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.size(F.array_distinct("_windows")) < F.size("_windows")
    last = F.size("_ordered") - 1
    same = lambda i, j: F.col("_ordered")[i]["h"] == F.col("_ordered")[j]["h"]
    repeated = F.filter(
        F.transform("_ordered", lambda w, i: F.when(
            F.when(i > 0, same(i, F.greatest(i - 1, F.lit(0)))).otherwise(False)
            | F.when(i < last, same(i, F.least(i + 1, last))).otherwise(False), w["i"])),
        lambda i: i.isNotNull())
    covered = F.aggregate(
        "_repeated",
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("before")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["before"])).alias("n"), i.alias("before")),
        lambda a: a["n"])
    return (hashed
            .withColumn("_ordered", F.when(twice, ordered))
            .withColumn("_repeated", F.when(F.col("_ordered").isNotNull(), F.sort_array(repeated)))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")))


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Keep ``doc_id`` and add the measures of each text that the rules are about.

    A null text counts as empty: all its measures are 0. The share of stop
    words is null for a text whose ``lang`` has no list of them, or is null
    itself, and breaks no rule then.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim("_text", F.lit(SPACES))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    listed = F.lower(F.regexp_extract("lang", "^[A-Za-z]*", 0)).isin(*STOP_WORD_LANGUAGES)
    words = (documents.select("doc_id", body.alias("_text"), listed.alias("_listed"))
             .withColumn("_words", F.when(F.length(trimmed) > 0, F.split(trimmed, f"[{SPACES}]+"))
                         .otherwise(F.array().cast("array<string>")))
             .withColumn("_lines", lines)
             .withColumn("n_words", F.size("_words")))
    stop = F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS)))
    ellipsis = F.size(F.filter("_lines", lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")))
    return (_repeated_window_words(words)
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"))
            .withColumn("_n_lines", F.size("_lines"))
            .withColumn("n_dup_lines", (F.col("_n_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .select("doc_id", computed_once(F.col("n_words").cast("long")).alias("n_words"),
                    "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    _ratio(F.col("word_chars"), F.col("n_words")).alias("mean_word_length"),
                    _ratio(F.col("n_symbols"), F.col("n_words")).alias("symbol_share"),
                    F.when(F.col("_listed"), _ratio(stop, F.col("n_words"))).alias("stop_word_share"),
                    _ratio(F.col("n_dup_lines"), F.col("_n_lines")).alias("repeated_line_share"),
                    _ratio(ellipsis, F.col("_n_lines")).alias("ellipsis_line_share")))


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a measured text breaks, as one array expression."""
    def broken(rule: Rule) -> Column:
        value = F.col(rule.measure)
        low = F.lit(False) if rule.low is None else value < rule.low
        high = F.lit(False) if rule.high is None else value > rule.high
        return F.when(low | high, F.lit(rule.name))

    return F.array_compact(F.array(*[broken(rule) for rule in rules])).cast("array<string>")


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20,
          max_repeated_percent: int = 30) -> DataFrame:
    """Measure every document and say whether it is kept.

    A document with fewer than ``min_words`` words, or with more than
    ``max_repeated_percent`` of its words in repeated windows, has
    ``base_failed`` set and is not kept; any other is kept if it breaks no
    rule. ``broken_rules`` names the rules broken. One row comes out for each
    row in, repeated rows included; an empty or null text is not kept.
    """
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    return (measure(documents)
            .withColumn("base_failed", base_failed)
            .withColumn("broken_rules", compile_rules(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))
