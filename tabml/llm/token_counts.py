"""Count the tokens that a unigram tokenizer would make, without making them.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass.
A word keeps all the spaces before it, since pieces may hold several spaces.
Dynamic programming carries, for each place in the word, the best score of the
text before it and the number of pieces of that best split. Of equal scores the
split whose last piece is longest wins, as in the ``tokenizers`` library's
unigram model. A character that no piece covers counts as its UTF-8 bytes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SPACE = "▁"
#: The first space of each run.
BEGIN = re.compile(f"{SPACE}(?<!{SPACE}{SPACE})")
UNKNOWN_PENALTY = 10.0
CACHED = 600_000
CACHED_LETTERS = 64


def vocabulary(model_path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece file that stand for text, with log-probabilities.

    Files of merges order their pieces by frequency but don't give it, so the
    n-th piece is taken to be as likely as 1 / (n + 1).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    kept = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = sorted(kept, key=lambda i: (-model.get_score(i), i))
    return [(model.id_to_piece(i), -math.log(n + 2)) for n, i in enumerate(ranked)]


class Counter:
    """Counts pieces by a unigram vocabulary."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.joined = any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.cache: dict[str, int] = {}

    def word(self, word: str) -> int:
        """The pieces of the best split of one word."""
        best, counts = [0.0], [0]
        found: list[tuple[int, float]] = []
        matches = self.pieces.iter(word)
        following = next(matches, None)
        for end, letter in enumerate(word, 1):
            found.clear()
            while following and following[0] < end:
                found.append(following[1])
                following = next(matches, None)
            found.sort(reverse=True)
            if not found or found[-1][0] > 1:
                found.append((1, self.unknown))
                cost = len(letter.encode())
            else:
                cost = 1
            top, count = -math.inf, 0
            for length, score in found:
                if best[end - length] + score > top:
                    top = best[end - length] + score
                    count = counts[end - length] + (cost if length == 1 else 1)
            best.append(top)
            counts.append(count)
        return counts[-1]

    def text(self, text: str | None) -> int:
        """The pieces of the best split of a text; one space is put before a text that begins with none.

        Words begin at runs of spaces. Where a piece holds a space after a
        letter, the text is one word.
        """
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        if self.joined:
            words = [text.removeprefix(SPACE)]
        elif SPACE * 2 in text:
            words = BEGIN.split(text if text[0] == SPACE else SPACE + text)[1:]
        else:
            words = text.removeprefix(SPACE).split(SPACE)
        found = list(map(self.cache.get, words))
        if None in found:
            found = [self._learn(w) if n is None else n for w, n in zip(words, found)]
        return sum(found)

    def _learn(self, word: str) -> int:
        count = self.cache.get(word)
        if count is None:
            count = self.word(SPACE + word)
            if len(self.cache) >= CACHED:
                self.cache.clear()
            if len(word) <= CACHED_LETTERS:
                self.cache[word] = count
        return count


def count_tokens(texts: DataFrame, text: Column, pieces: list[tuple[str, float]], name: str) -> DataFrame:
    """``texts`` with one more column: the number of pieces of each whole text, 0 for null and empty texts."""
    shared = texts.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf(LongType())
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(shared.value)
        for batch in batches:
            yield pd.Series([counter.text(t) for t in batch], dtype="int64")

    return texts.withColumn(name, counted(text))
