"""Token ids against the tokenizer libraries: storage, packing, SentencePiece."""

from __future__ import annotations

import glob
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pagemill.llm import packing, piece_bpe, token_store
from pagemill.llm.byte_bpe import ByteBpe, vocabulary


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_byte_bpe_equals_whole_texts(tokenizer):
    rnd = random.Random(3)
    texts = ["".join(rnd.choice("ab the\n\t \x1c\x85é!,1'日") for _ in range(rnd.randint(0, 40))) for _ in range(3000)]
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(map(ids_of, ByteBpe(vocabulary("byte_bpe_50k.json")).encode(texts))) == want


def test_words_are_remembered_without_the_marks_and_lines_around_them(tokenizer):
    encoder = ByteBpe(vocabulary("byte_bpe_50k.json"))
    text = "a house. A house, a house!\nhouse été? été"
    assert ids_of(encoder.encode([text])[0]) == tokenizer.encode(text, add_special_tokens=False).ids
    assert set(encoder.known) == {"a", " a", " A", " house", "house", " été", ".", ",", "!\n", "?"}


def test_token_store_round_trip(spark, tokenizer, odd_docs, odd_rows, no_docs, scratch):
    path = os.path.join(scratch, "store")
    token_store.write_token_store(odd_docs, path, vocabulary("byte_bpe_50k.json"))
    rows = sorted(token_store.read_token_store(spark, path).collect(), key=lambda r: r.start)
    want = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in sorted(odd_rows, key=lambda r: r[0])]
    assert [(r.doc_id, ids_of(r.ids)) for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0, *(len(ids) for _, ids in want)])[:-1].tolist()
    (one,) = token_store.read_token_store(spark, path, [7]).collect()
    assert one in rows and one.doc_id == 7
    empty = os.path.join(scratch, "empty")
    token_store.write_token_store(no_docs, empty, vocabulary("byte_bpe_50k.json"))
    assert token_store.read_token_store(spark, empty).count() == 0


def test_pieces_on_their_way_to_sequences_are_stored_small(spark, odd_docs, odd_rows):
    pattern = f"{spark.conf.get('spark.checkpoint.dir')}/token-pieces-*/*.parquet"
    before = set(glob.glob(pattern))
    rows = packing.pack_documents(odd_docs).collect()
    assert sum(len(r.doc_ids) for r in rows) >= len(odd_rows)
    files = set(glob.glob(pattern)) - before
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_packing_places_every_piece_once(tokenizer, odd_docs, odd_rows, no_docs):
    rows = packing.packed_pieces(odd_docs).collect()
    ids = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for _, t in odd_rows)
    want = sorted(zlib.crc32(np.array(x[max(0, e - 2048) : e], "<u4").tobytes()) for x in ids for e in range(len(x), 0, -2048))
    assert sorted(r.ids_crc32 for r in rows) == want
    ends = {(r.doc_id, r.start + r.length) for r in rows}
    assert all(r.start == 0 or (r.doc_id, r.start) in ends for r in rows)
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= packing.CAPACITY
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in odd_rows)
    assert sum(r.length for r in rows) == total
    assert packing.packed_pieces(no_docs).count() == packing.pack_documents(no_docs).count() == 0


def test_plans_use_up_the_histogram_with_few_sequences():
    rnd = np.random.default_rng(5)
    for capacity, most in ((64, 64), (256, 90), (256, 256)):
        histogram = np.zeros(capacity + 1, np.int64)
        np.add.at(histogram, rnd.integers(1, most + 1, 5000), 1)
        plan = packing.plan_sequences(histogram, capacity)
        used = np.zeros_like(histogram)
        for lengths, n in plan:
            assert sum(lengths) <= capacity and n > 0
            np.add.at(used, list(lengths), n)
        assert (used == histogram).all()
        assert sum(n for _, n in plan) <= 1.02 * (histogram @ np.arange(capacity + 1)) / capacity + 1


def test_fitted_patterns_pack_most_pieces_of_small_inputs():
    rnd = np.random.default_rng(3)
    left = np.bincount(np.clip(rnd.lognormal(6, 0.8, 10_000).astype(int), 1, 2047), minlength=2049)
    before = left.copy()
    plan = packing.full_sequences(left, 2048)
    assert all(sum(lengths) == 2048 for lengths, _ in plan) and (left >= 0).all()
    assert sum(len(lengths) * n for lengths, n in plan) == (before - left).sum() > 0.5 * before.sum()


def test_pieces_equal_the_library():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    own = piece_bpe.PieceBpe(vocabulary("piece_bpe_32k.model"))
    rnd = random.Random(4)
    texts = ["".join(rnd.choice("aabthe ▁\n1é日⁇") for _ in range(rnd.randint(0, 50))) for _ in range(4000)]
    texts += ["x" * 5000, "the" * 700, " " * 300, "".join(rnd.choice("abnthe") for _ in range(2000))]
    want = library.encode(texts)
    assert [np.frombuffer(x, "<i4").tolist() for x in own.encode(texts)] == want
    assert own.decode(want) == [library.decode(x) for x in want]


def test_piece_columns(odd_docs, odd_rows, no_docs):
    model = vocabulary("piece_bpe_32k.model")
    back = piece_bpe.decode_pieces(piece_bpe.encode_pieces(odd_docs, model), model)
    assert sorted((r.doc_id, r.decoded) for r in back.collect()) == sorted((i, (t or "").replace("▁", " ")) for i, t in odd_rows)
    assert piece_bpe.encode_pieces(no_docs, model).count() == 0
