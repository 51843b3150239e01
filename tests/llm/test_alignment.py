"""Alignment of two tokenizers against a search for common ends, token by token."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from logward.llm import alignment, queries

# Made-up texts: special tokens spelled out, the blank sign of the pieces, odd blanks, long runs.
TEXTS = [None, "", " ", "a", "The cat's  hat.\n\n\tÜnïcode 你好 🙂", "</s><|endoftext|><unk>", "not a▁blank",
         "the cat and the hat and the dog " * 30, "x" * 30_000, "the cat and the hat", "the cat and the hat"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x", "y", "z") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, id string, pairs string, row string")


def _groups(text, first, second):
    """Groups of ids, by walking along both tokenizations."""
    data, sides = b" " + (text or "").encode(), []
    for tokens in (first, second):
        ids = tokens.encode([text or ""])[0].tolist()
        if b"".join(tokens.token_bytes[i] for i in ids) != data or not text:
            return []
        ends = np.cumsum([len(tokens.token_bytes[i]) for i in ids]).tolist()
        sides.append(list(zip(ids, ends, strict=True)))
    cuts = sorted({end for _, end in sides[0]} & {end for _, end in sides[1]})
    return [[[i for i, end in side if start < end <= cut] for side in sides]
            for start, cut in zip([0, *cuts], cuts, strict=False)]


def test_groups_and_link_counts(docs, tokenizers):
    first, second = alignment.byte_level_tokens(tokenizers[0]), alignment.piece_tokens(tokenizers[1])
    size = len(second.token_bytes)
    groups = {k: _groups(text, first, second) for k, text in enumerate(TEXTS)}
    held = [*range(len(TEXTS)), 4]
    counts = Counter((a[-1], b[-1]) for k in held for a, b in groups[k])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for share in (1 / 200_000, 1 / 20):  # with and without rare pairs
        rows = alignment.link_strength(alignment.align_texts(docs, *tokenizers), size, share).collect()
        assert sorted(r["id"] for r in rows) == sorted(held)
        for r in rows:
            own = groups[r["id"]]
            links = [(a[-1], b[-1]) for a, b in own]
            assert r["groups"] == ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
            assert (r["n_first"], r["n_second"]) == tuple(sum(len(g[k]) for g in own) for k in (0, 1))
            assert r["n_groups"] == r["n_links"] == len(own)
            assert r["n_best"] == sum(counts[link] == most[link[1]] for link in links)
            assert r["count_sum"] == sum(counts[link] for link in links)


def test_byte_level_ids_equal_the_tokenizer_file(tokenizers):
    own = alignment.byte_level_tokens(tokenizers[0])
    other = Tokenizer.from_file(tokenizers[0])
    other.encode_special_tokens = True
    texts = [t for t in TEXTS if t]
    assert [ids.tolist() for ids in own.encode(texts)] == \
        [other.encode(" " + t, add_special_tokens=False).ids for t in texts]


def test_shared_cuts():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (np.unique([0, 99, *rng.integers(0, 99, rng.integers(0, 60))]) for _ in range(2))
        assert a[alignment.shared_cuts(a, b)].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_empty_table(docs, tokenizers):
    assert alignment.link_strength(alignment.align_texts(docs.limit(0), *tokenizers), 9).count() == 0


def test_query_on_stored_documents(spark, data_root):
    rows = queries.aligned_tokenizers(spark, f"{data_root}/odd").collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) > 0
    for r in rows:
        assert r["n_groups"] == r["n_links"] >= r["n_best"] and r["count_sum"] >= r["n_links"]
        assert len(r["groups_sha256"]) == (64 if r["n_a"] else 0)
    assert hashlib.sha256(b"").hexdigest() not in {r["groups_sha256"] for r in rows}
