"""Personal data by fixed patterns, widened by a skip-chain conditional random field.

The patterns find well-formed addresses and numbers. They miss some, for
example a phone number and a card number with a single space between them,
which read as one number of impossible length. The field labels every token
with a digit or an at sign: neighbours share potentials, and so do distant
tokens of the same shape or content, which keeps a text's labels consistent.
Its potentials are learned from what the patterns find in a sample. A span that
the field adds must still pass its kind's own check.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.sampling import bounded_sample

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# starts only where a run of digits does, so a long run is read once
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
FIRST = frozenset(string.digits + string.ascii_letters + "+(")     # characters that a token may begin with
LAST = frozenset(string.digits + string.ascii_letters + ")")       # and end with


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _digits(text: str) -> str:
    return "".join([c for c in text if "0" <= c <= "9"])


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))
    if kind == "card":
        return 14 <= len(digits := _digits(text)) <= 19 and luhn(digits)
    return kind != "phone" or 10 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, found from their at signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span(start, domain.end(), "email")
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, ordered by start and then by kind."""
    spans = list(_emails(text))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        spans += [Span(m.start(), m.end(), kind) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(spans, key=_order)


def _order(span: Span) -> tuple:
    return span.start, KINDS.index(span.kind), span.end


class Token(NamedTuple):
    start: int
    end: int
    shape: str     # its text with letters as a, digits as 9 and long runs cut short
    label: int     # 0: nothing found by the patterns, else place of the kind plus 1


def tokens(text: str, spans: list[Span]) -> list[Token]:
    """Tokens with a digit or an at sign, without the punctuation around them."""
    found, k = [], 0
    by_end = sorted(spans, key=lambda s: s.end)
    for match in TOKEN.finditer(text):
        start, end = match.span()
        while start < end and text[start] not in FIRST:
            start += 1
        while start < end and text[end - 1] not in LAST:
            end -= 1
        if start == end:
            continue
        inner = text[start:end]
        while k < len(by_end) and by_end[k].end <= start:
            k += 1
        label = next((KINDS.index(s.kind) + 1 for s in by_end[k:k + 4] if s.start < end and start < s.end), 0)
        shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", inner))
        found.append(Token(start, end, re.sub(r"9{20,}", "9*", shape)[:40], label))
    return found


@dataclass
class FieldPotentials:
    """Learned log-potentials of the five labels."""

    shapes: dict[str, np.ndarray]
    unknown: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _links(text: str, found: list[Token]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbours with one white space or less punctuation between, and each token's last lookalike."""
    chain = [(i - 1, i) for i in range(1, len(found)) if found[i].start - found[i - 1].end <= 2]
    skip, last = [], {}
    for i, token in enumerate(found):
        key = token.shape
        if key in last and last[key] != i - 1:
            skip.append((last[key], i))
        last[key] = i
    return chain, skip


def learn(documents: DataFrame, max_documents: int = 20_000, seed: int = 3) -> FieldPotentials:
    """Learn the potentials from what the patterns find.

    Counts labels by shape, and pairs of labels by kind of link, over at most
    ``max_documents`` documents with a digit or an at sign, chosen by a seeded
    hash. Pair potentials say how much more often two labels meet than by chance.
    """
    telling = documents.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    sample = bounded_sample(telling, "doc_id", max_documents, seed).select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = tokens(text, pattern_spans(text))
                counts.update(("shape", t.shape, t.label, 0) for t in found)
                for name, links in zip(("chain", "skip"), _links(text, found)):
                    counts.update((name, "", found[i].label, found[j].label) for i, j in links)
        rows = [(*key, n) for key, n in counts.items()]
        names = ["what", "shape", "one", "other", "n"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=pa.schema(
            [("what", pa.string()), ("shape", pa.string()), ("one", pa.int64()), ("other", pa.int64()), ("n", pa.int64())]))

    rows = (sample.mapInArrow(count, "what string, shape string, one long, other long, n long")
            .groupBy("what", "shape", "one", "other").agg(F.sum("n").alias("n"))
            .where("what <> 'shape' or n >= 3").collect())
    size = len(KINDS) + 1
    pairs = {"chain": np.full((size, size), 0.5), "skip": np.full((size, size), 0.5)}
    shapes: dict[str, np.ndarray] = {}
    for r in rows:
        if r.what == "shape":
            shapes.setdefault(r.shape, np.full(size, 0.5))[r.one] += r.n
        else:
            pairs[r.what][r.one, r.other] += r.n

    def lift(table: np.ndarray) -> np.ndarray:
        share = table / table.sum()
        return np.clip(np.log(share / np.outer(share.sum(axis=1), share.sum(axis=0))), -2, 2)

    return FieldPotentials({s: np.log(c / c.sum()) for s, c in shapes.items()},
                           np.log(np.array([0.96] + [0.01] * len(KINDS))), lift(pairs["chain"]), lift(pairs["skip"]))


def beliefs(unary: np.ndarray, edges: np.ndarray, potentials: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Label chances of every node by loopy message passing.

    ``edges`` has two nodes a row and ``potentials`` a table for each. All
    messages of all texts are renewed together until they settle, or for
    ``rounds`` rounds.
    """
    source = np.concatenate([edges[:, 0], edges[:, 1]])
    target = np.concatenate([edges[:, 1], edges[:, 0]])
    tables = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
    back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
    messages = np.zeros((len(source), unary.shape[1]))
    total = unary
    for _ in range(rounds if len(edges) else 0):
        sent = (total[source] - messages[back])[:, :, None] + tables
        top = sent.max(axis=1, keepdims=True)
        new = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
        new -= new.max(axis=1, keepdims=True)
        moved = np.abs(new - messages).max()
        messages = (messages + new) / 2
        total = unary.copy()
        np.add.at(total, target, messages)
        if moved < 1e-3:
            break
    chances = np.exp(total - total.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def field_spans(texts: list[str], found: list[list[Token]], base: list[list[Span]],
                field: FieldPotentials, sure: float = 0.8) -> list[list[Span]]:
    """Spans that the field adds to those of the patterns, for a batch of texts.

    Neighbouring tokens of one label make one span. It is added if every token
    is ``sure``, none is part of a pattern's span, and the whole passes the
    check of its kind.
    """
    unary, edges, tables, offset = [], [], [], 0
    for text, row in zip(texts, found):
        for token in row:
            known = np.full(len(KINDS) + 1, -12.0)
            known[token.label] = 0.0
            unary.append(known if token.label else field.shapes.get(token.shape, field.unknown))
        for table, links in zip((field.chain, field.skip), _links(text, row)):
            edges += [(i + offset, j + offset) for i, j in links]
            tables += [table] * len(links)
        offset += len(row)
    if not unary:
        return [[] for _ in texts]
    chances = beliefs(np.array(unary), np.array(edges, dtype=np.intp).reshape(-1, 2),
                      np.array(tables).reshape(-1, len(KINDS) + 1, len(KINDS) + 1))
    added, offset = [], 0
    for text, row, spans in zip(texts, found, base):
        own = chances[offset:offset + len(row)]
        offset += len(row)
        new: list[Span] = []
        run: tuple[int, int, int] | None = None
        for token, chance in zip(row, own):
            label = int(chance.argmax())
            if token.label or not label or chance[label] < sure:
                run = None
                continue
            joined = run if run and run[2] == label and token.start - run[1] <= 1 else None
            run = (joined[0] if joined else token.start, token.end, label)
            kind = KINDS[label - 1]
            whole = text[run[0]:run[1]]
            if _well_formed(kind, whole) and _valid(kind, whole):
                new = [s for s in new if s.start != run[0]] + [Span(run[0], run[1], kind)]
        added.append([s for s in new if not any(s.start < b.end and b.start < s.end for b in spans)])
    return added


def _well_formed(kind: str, text: str) -> bool:
    if kind == "email":
        return [(s.start, s.end) for s in _emails(text)] == [(0, len(text))]
    return {"ip": IP, "card": CARD, "phone": PHONE}[kind].fullmatch(text) is not None


def find(documents: DataFrame, field: FieldPotentials) -> DataFrame:
    """Find the personal data of every text.

    Returns ``doc_id``, ``base`` (what the patterns find) and ``spans`` (that
    and what the field adds), both arrays of kind, start and end in code
    points, ordered by start and kind. A null or empty text has none; repeated
    rows get the same spans.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["" if t is None else t for t in batch.column(1).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            found = [tokens(t, s) for t, s in zip(texts, base)]
            every = [sorted(b + a, key=_order) for b, a in zip(base, field_spans(texts, found, base, field))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _span_array(base), _span_array(every)], names=["doc_id", "base", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search(batch.slice(k, 500) for batch in batches for k in range(0, batch.num_rows, 500))

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, base {SPANS}, spans {SPANS}")


SPANS = "array<struct<kind: string, start: int, end: int>>"


def _span_array(rows: list[list[Span]]) -> pa.Array:
    return pa.array([[{"kind": s.kind, "start": s.start, "end": s.end} for s in row] for row in rows],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def redact(documents: DataFrame, field: FieldPotentials) -> DataFrame:
    """Replace all personal data by its kind in angle brackets, such as ``<email>``.

    Keeps the columns and rows of ``documents``, with ``n_chars`` renewed
    where there is one. Overlapping spans are replaced as one.
    """
    columns = documents.columns
    text_at = columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                texts = batch.column(text_at).to_pylist()
                plain = ["" if t is None else t for t in texts]
                base = [pattern_spans(t) for t in plain]
                found = [tokens(t, s) for t, s in zip(plain, base)]
                added = field_spans(plain, found, base, field)
                new = [t if t is None else _masked(t, sorted(b + a, key=_order)) for t, b, a in zip(texts, base, added)]
                arrays = list(batch.columns)
                arrays[text_at] = pa.array(new, pa.string())
                yield pa.RecordBatch.from_arrays(arrays, names=columns)

    clean = documents.mapInArrow(replace, documents.schema)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else clean


def _masked(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join(parts) + text[at:]
