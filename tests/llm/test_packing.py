"""Packing against the tokenizers library and an exhaustive search; all texts are made up."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest

from tabml.llm import packing, queries


def test_fullest_combination_matches_exhaustive_search():
    rng = random.Random(3)
    for _ in range(150):
        available = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(0, 5))}
        room = rng.randint(0, 60)
        numbers = itertools.product(*[range(n + 1) for n in available.values()])
        best = max(t for pick in numbers if (t := sum(k * n for k, n in zip(available, pick))) <= room)
        chosen = packing.fullest(available, room)
        assert sum(k * n for k, n in chosen.items()) == best
        assert all(0 < n <= available[k] for k, n in chosen.items())


def test_plan_uses_every_piece_in_few_steps():
    rng = random.Random(5)
    counts = {k: rng.randint(1, 10**9) for k in range(1, 2049)}
    steps = packing.plan(counts, 2048)
    used = dict.fromkeys(counts, 0)
    for held, alike in steps:
        assert sum(k * n for k, n in held.items()) <= 2048
        for k, n in held.items():
            used[k] += n * alike
    assert used == counts and len(steps) < 5 * 2048
    least = -(-sum(k * n for k, n in counts.items()) // 2048)
    assert sum(alike for _, alike in steps) < 1.01 * least


def check_places(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(own))]
        assert [at for at, _ in sorted(own)] == ends[:-1] and ends[-1] <= capacity
    return len(sequences)


def test_documents_are_packed_whole(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = ["Pack me", None, "", "long word " * 5000, "é🎉 ok", *[f"text number {n} " * (n % 40) for n in range(300)]]
    texts += ["same text"] * 200
    rows = [(n, t) for n, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.packed_documents(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}")
    want, tokens = [], 0
    for n, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        tokens += len(ids)
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            want.append((n, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    assert check_places(got, 2048) <= -(-tokens // 2048) + 1


def test_odd_pieces(spark):
    pieces = spark.createDataFrame([(5, "a")] * 40 + [(3, None)] * 7 + [(8, "b")], "size int, offset string")
    got = packing.pack(pieces, "size", 8)
    assert got.columns == ["size", "offset", "sequence_id", "offset_"]
    rows = [{"sequence_id": r["sequence_id"], "offset": r["offset_"], "length": r["size"]} for r in got.collect()]
    assert len(rows) == 48 and check_places(rows, 8) == 41
    assert packing.pack(pieces.limit(0), "size", 8).count() == 0
    for wrong in (0, 9, None):
        with pytest.raises(ValueError):
            packing.pack(spark.createDataFrame([(wrong,)], "length int"), capacity=8)
