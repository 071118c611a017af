"""Byte-pair encoding with a contiguous rank array, and decoding.

A word is held as the boundaries of its parts beside the merge ranks of each
pair of neighbours. The lowest rank is found by a scan, its boundary deleted
and the two ranks beside it refreshed, until no pair can be merged. Words
longer than ``SCAN`` parts keep the same ranks in a heap, since scans would
take quadratic time there.

The settings come from a tokenizer file of the ``tokenizers`` library: its
normalizer, split pattern, merges and special tokens. The result equals that
library's ``encode`` without added special tokens, and its ``decode``.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.common import slices

SCAN = 256
CACHED = 600_000
#: Text of which the normalizer changes no more than the case: Latin letters without combining marks.
PLAIN = re.compile(r"[\t-\r -~\u00a0-\u017f]*")
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it prints, else the next one from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(others)) for b in range(256)]


@dataclass
class Encoder:
    """Encodes texts by the settings of a tokenizer file, given as its JSON text.

    Only files that split text by a pattern into words, map bytes to letters
    and mark the ends of words are supported.
    """

    settings: str
    known: dict[str, bytes] = field(default_factory=dict)
    cache: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self):
        from tokenizers import Tokenizer

        loaded = json.loads(self.settings)
        model = loaded["model"]
        split = loaded["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or not split["invert"]:
            raise ValueError("the tokenizer file needs BPE with word ends and a pattern that finds words")
        vocab: dict[str, int] = model["vocab"]
        self.ranks = {vocab[a] << 32 | vocab[b]: n for n, (a, b) in enumerate(model["merges"])}
        self.joined = [vocab[a + b] for a, b in model["merges"]]
        self.inner = [vocab[c] for c in byte_letters()]
        self.final = [vocab[c + model["end_of_word_suffix"]] for c in byte_letters()]
        # The normalizer leaves a space as the only white space.
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", " "))
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")" if marks else "(?!)()")
        plain = loaded | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        self.normalize = Tokenizer.from_str(json.dumps(plain)).normalizer.normalize_str
        self.names = {n: t for t, n in {**vocab, **self.special}.items()}

    def merged(self, word: str) -> bytes:
        """The packed ids of one word."""
        *head, last = word.encode()
        parts = [*map(self.inner.__getitem__, head), self.final[last]]
        return array("i", self._by_scan(parts) if len(parts) <= SCAN else self._by_heap(parts)).tobytes()

    def _by_scan(self, parts: list[int]) -> list[int]:
        rank = self.ranks.get
        ranks = [rank(a << 32 | b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            k = ranks.index(least)
            parts[k] = self.joined[least]
            del parts[k + 1], ranks[k]
            if k < len(ranks):
                ranks[k] = rank(parts[k] << 32 | parts[k + 1], NEVER)
            if k:
                ranks[k - 1] = rank(parts[k - 1] << 32 | parts[k], NEVER)
        return parts

    def _by_heap(self, parts: list[int]) -> list[int]:
        """The same merges for a long word: the heap holds (rank, place, pair); outdated entries are skipped."""
        last = len(parts)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        pairs = [a << 32 | b for a, b in zip(parts, parts[1:])]
        heap = [(self.ranks[p], k, p) for k, p in enumerate(pairs) if p in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, k, pair = heapq.heappop(heap)
            n = after[k]
            if parts[k] < 0 or n == last or parts[k] << 32 | parts[n] != pair:
                continue
            parts[k], parts[n] = self.joined[rank], -1
            after[k] = after[n]
            if after[k] < last:
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < last and (pair := parts[a] << 32 | parts[b]) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], a, pair))
        return [p for p in parts if p >= 0]

    def _chunk(self, chunk: str) -> bytes:
        """The packed ids of what stands between two white spaces."""
        ids = b"".join([self.known.get(w) or self._learn(self.known, w, self.merged(w)) for w in self.words.findall(chunk)])
        return self._learn(self.cache, chunk, ids)

    @staticmethod
    def _learn(cache: dict[str, bytes], text: str, ids: bytes) -> bytes:
        if len(cache) >= CACHED:
            cache.clear()
        if len(text) <= SCAN:
            cache[text] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for null. Special tokens written in the text keep their ids.

        The pattern finds no word that crosses white space, so chunks between
        white spaces are encoded apart and the frequent ones remembered.
        """
        out = []
        for piece in self.marks.split(text or ""):
            if piece in self.special:
                out.append(array("i", [self.special[piece]]).tobytes())
                continue
            chunks = piece.lower().split() if PLAIN.fullmatch(piece) else self.normalize(piece).split(" ")
            found = list(map(self.cache.get, chunks))
            if None in found:
                found = [self._chunk(c) if ids is None else ids for c, ids in zip(chunks, found)]
            out += found
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, joined by a space each, as for files that name no decoder."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def encode_texts(texts: DataFrame, tokenizer: str, text_col: str, ids_name: str, text_name: str) -> DataFrame:
    """All columns of ``texts`` with two more: the ids of each text, and the text that they decode to.

    tokenizer is the path of a tokenizer file, which the driver reads. A null or
    empty text has no ids and decodes to an empty text. Texts are encoded
    whole, each where it lies; nothing is shuffled.
    """
    with open(tokenizer, encoding="utf-8") as file:
        settings = texts.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(settings.value)
        for rows in slices(batches, 256):
            ids = [encoder.encode(t) for t in rows[text_col].to_pylist()]
            decoded = pa.array(map(encoder.decode, ids), pa.string())
            columns = [*rows.columns, pa.array(ids, pa.list_(pa.int32())), decoded]
            yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, ids_name, text_name])

    schema = texts.select("*", F.array().cast("array<int>").alias(ids_name), F.lit("").alias(text_name)).schema
    return texts.mapInArrow(run, schema)
