"""Token storage, packing and piece encoding against the vocabularies' own libraries."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitecat.llm import packing, pieces, wavelet
from sitecat.session import scratch_path


@pytest.fixture(scope="module")
def expected(odd_texts, vocabularies):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [(i, tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text in odd_texts]


def key(row):
    return (row[0] is not None, row)


def test_wavelet_matrix_matches_a_plain_array():
    rng = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 3000):
        ids = rng.integers(0, 40, n) * 1500
        matrix = wavelet.WaveletMatrix.build(ids)
        assert matrix.ids().tolist() == ids.tolist()
        for i in range(0, n, 97):
            assert matrix.access(i) == ids[i]
        for token in (0, 1500, 1501, 70_000):
            places = np.flatnonzero(ids == token)
            assert matrix.rank(token) == len(places)
            assert matrix.rank(token, n // 2) == (places < n // 2).sum()
            assert [matrix.select(token, k) for k in range(len(places))] == places.tolist()


def test_stored_tokens_come_back_in_order(spark, odd_documents, no_documents, expected, vocabularies):
    tokenizer = os.path.join(vocabularies, "byte_bpe_50k.json")
    path = scratch_path(spark, "test-tokens")
    wavelet.write_tokens(odd_documents, path, tokenizer, end_id=2, shard_tokens=700)
    rows = sorted(wavelet.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    found = [(r["doc_id"], np.frombuffer(r["tokens"], "<u4").tolist()) for r in rows]
    assert sorted(found, key=key) == sorted([(i, [*ids, 2]) for i, ids in expected], key=key)
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in rows), key=lambda i: (i is not None, i))
    places = sorted(map(tuple, wavelet.find_token(spark, path, 13).collect()), key=key)
    assert places == sorted([(i, k) for i, ids in expected for k, x in enumerate(ids) if x == 13], key=key)

    empty = scratch_path(spark, "test-tokens")
    wavelet.write_tokens(no_documents, empty, tokenizer)
    assert wavelet.read_tokens(spark, empty).count() == 0


def test_cheapest_cuts_match_all_choices():
    rng = np.random.default_rng(2)
    for _ in range(50):
        ends = np.cumsum(rng.integers(1, 8, 12))
        penalties = rng.integers(0, 6, 12)
        best = [0.0]
        for j, end in enumerate(ends):
            penalty = 0 if j == len(ends) - 1 else penalties[j]
            best.append(min(best[i] + 12 - (end - (ends[i - 1] if i else 0)) + penalty for i in range(j + 1) if end - (ends[i - 1] if i else 0) <= 12))
        cuts = packing.plan_cuts(ends, penalties, 12)
        cost = sum(12 - size for size in np.diff(np.append(0, ends[cuts]))) + sum(penalties[cuts[:-1]])
        assert cost == best[-1]


def test_packing_keeps_every_id_once(odd_documents, no_documents, expected, vocabularies):
    tokenizer = os.path.join(vocabularies, "byte_bpe_50k.json")
    rows = packing.pack_documents(odd_documents, tokenizer, end_id=1, length=256).collect()
    sequences = {}
    for r in rows:
        assert len(r["tokens"]) == 4 * r["length"] > 0
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    # Documents with one id are told apart by their sizes.
    found = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        found.setdefault((r["doc_id"], r["doc_tokens"]), []).append(r["tokens"])
    whole = {}
    for i, ids in expected:
        whole.setdefault((i, len(ids) + 1), []).append(np.array([*ids, 1], "<u4").tobytes())
    assert {k: sum(map(len, v)) for k, v in found.items()} == {k: sum(map(len, v)) for k, v in whole.items()}
    once = [k for k, v in whole.items() if len(v) == 1]
    assert all(zlib.crc32(b"".join(found[k])) == zlib.crc32(whole[k][0]) for k in once)
    assert packing.pack_documents(no_documents, tokenizer, end_id=1).count() == 0


def test_pieces_equal_the_library(odd_documents, no_documents, odd_texts, vocabularies):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(vocabularies, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    encoded = pieces.encode_pieces(odd_documents, model)
    rows = encoded.select("doc_id", "ids", pieces.decode_pieces(F.col("ids"), model).alias("decoded")).collect()
    ids = [(i, [*library.encode(text or ""), 2]) for i, text in odd_texts]
    assert sorted(((r["doc_id"], r["ids"], r["decoded"]) for r in rows), key=key) == sorted(((i, x, library.decode(x)) for i, x in ids), key=key)
    assert pieces.encode_pieces(no_documents, model).count() == 0
