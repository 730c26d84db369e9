"""Tree encoding against the library's encoding of whole texts."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
import tiktoken

from tallyframe.llm.bpe import SPLIT_PATTERN, TreeCodec, digest_documents, encode_documents, read_vocabulary


@pytest.fixture(scope="module")
def whole():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_vocabulary().splitlines())}
    return tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_any_cut_gives_the_same_tokens(whole):
    codec, pick = TreeCodec(read_vocabulary()), random.Random(3)
    parts = ["'", "re", "s", " ", "  ", "\n", "a", "é", "1", "漢", "!", "\t", "word", " the", " ", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(60)))
        ids = codec.encode(text, leaf_chars=pick.choice([1, 3, 7]))
        assert ids == whole.encode_ordinary(text), repr(text)
        assert codec.decode(ids).decode() == text


def test_documents(documents, whole):
    texts = ["", None, "Hello world's end", "no-space" * 3000, "zwei  Wörter\n" * 4000, "漢字" * 5000]
    rows = documents(list(enumerate(texts)))
    digests = {r.doc_id: r for r in digest_documents(rows, read_vocabulary()).collect()}
    encoded = {r.doc_id: r for r in encode_documents(rows, read_vocabulary()).collect()}
    for i, text in enumerate(texts):
        ids = whole.encode_ordinary(text or "")
        assert encoded[i].token_ids == ids
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_documents(documents([]), read_vocabulary()).count() == 0
