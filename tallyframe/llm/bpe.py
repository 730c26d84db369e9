"""Byte-level BPE by tree reduction: encode halves, then mend the seam.

A text's encoding is built like a sum: short pieces are encoded on their own,
and two neighbours are joined by encoding again only a window around the seam.
The window grows on both sides up to a place where the encoding provably does
not depend on what lies beyond: a space after a printable ASCII character.
No match of the split pattern holds white space after another character, so
a match always starts there, and tokens never cross a match's start.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# Contractions, words, numbers, other signs and white space, in this order.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_CHARS = 4096
LEAF_TOKENS = 4096


class TreeCodec:
    """Encoder and decoder of one vocabulary, given as the content of its rank file."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self._encoding = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._after_space = [t[:1] == b" " for t in self.tokens]
        self._printable_end = [0x21 <= (t[-1] if t else 0) <= 0x7E for t in self.tokens]

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
        """Token ids of a text."""
        if len(text) <= leaf_chars:
            return self._encoding.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle], leaf_chars), self.encode(text[middle:], leaf_chars))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of two texts put together, from the encodings of both."""
        start = len(left) - 1
        while start > 0 and not self._stable(left, start):
            start -= 1
        end = 1
        while end < len(right) and not self._stable(right, end):
            end += 1
        start = max(start, 0)
        window = b"".join(self.tokens[t] for t in left[start:] + right[:end])
        return left[:start] + self._encoding.encode_ordinary(window.decode("utf-8")) + right[end:]

    def _stable(self, ids: list[int], at: int) -> bool:
        """Whether a match of the split pattern starts at token ``at`` whatever surrounds it."""
        return self._after_space[ids[at]] and self._printable_end[ids[at - 1]]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a token sequence, put together up the same tree."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join([self.tokens[t] for t in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


_CODECS: dict[str, TreeCodec] = {}


def _codec(rank_file: bytes) -> TreeCodec:
    key = hashlib.sha256(rank_file).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = TreeCodec(rank_file)
    return _CODECS[key]


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> bytes:
    """Rank file of a public tokenizer; ``folder`` defaults to the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode every text: ``doc_id`` and ``token_ids``.

    Every encoding is decoded again, and one that does not give back its text
    stops the job. A null text counts as empty and has no tokens. Repeated rows give
    repeated rows.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for part in _slices(batch):
                texts = [text or "" for text in part.column(1).to_pylist()]
                ids = [codec.encode(text) for text in texts]
                if any(codec.decode(i) != text.encode() for i, text in zip(ids, texts)):
                    raise ValueError("tokens do not decode to their text")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def digest_documents(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode and decode every text and return digests instead of the tokens.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256``
    of the decoded bytes. Made next to the encoder, so that no token array
    leaves the task.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(rank_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        decimal = [str(i) for i in range(len(codec.tokens))]
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for value in batch.column(1):
                ids = codec.encode(value.as_py() or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(",".join([decimal[i] for i in ids]).encode()).hexdigest())
                decoded_sha.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(decoded_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _slices(batch: pa.RecordBatch, rows: int = 128) -> Iterator[pa.RecordBatch]:
    """Pieces of a batch, so that only some hundred texts' tokens are held at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
