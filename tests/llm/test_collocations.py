"""Phrase mining against plain counting; all texts are made up."""

import random
import re
from collections import Counter

import numpy as np

from tabml.llm import collocations
from tabml.llm.common import written


def plain(rows, least, top, held):
    """The same result by counting every phrase in memory."""
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        longer = Counter()
        for phrase, a in f.items():
            for n in range(2, len(phrase)):
                for k in range(len(phrase) - n + 1):
                    part = phrase[k : k + n]
                    longer[part] = max(longer[part], a if a >= least else 0)
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least or 100 * longer[phrase] >= held * a and longer[phrase]:
                continue
            cuts = [(2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def texts():
    rng = random.Random(11)
    words = [*"abcdefgh", "é", "L'a", "\x1c", " x", "new", "york"]
    rows = [
        (rng.choice(["en", "en", "en", "fr", None]), "".join(rng.choice(words) + rng.choice(["  ", " ", "\t", " ", " ", ". ", ",", "\n"]) for _ in range(60)))
        for _ in range(300)
    ]
    rows += [("en", "in New York city " * 40), ("en", "new york"), ("und", "a b c d"), ("fr", None), ("fr", ""), ("xx", "a. b"), ("zz", " .\t")]
    return rows + [("fr", "tell me why now, tell me why")] * 50


def test_phrases_match_plain_counting(spark, monkeypatch):
    rows = texts()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, chunk string, f int").repartition(5)
    got = collocations.collocations(table, least=5, top=60)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 5, 60, 80)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_pairs_are_not_sent_back_to_their_chunks(spark, monkeypatch):
    """Rare pairs that share a bit with frequent ones change nothing, and nothing that grows with the chunks is joined."""
    monkeypatch.setattr(collocations, "MARKS", 64)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 500)
    made = {}
    monkeypatch.setattr(collocations, "written", lambda df, name: made.setdefault(name, df) and written(df, name))
    rows = texts()
    got = collocations.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3), least=5, top=60)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 5, 60, 80)
    assert "CoGroup" not in made["phrases"]._jdf.queryExecution().optimizedPlan().toString()


def test_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).count() == 0
    few = spark.createDataFrame([("en", "one two"), (None, None)], "lang string, text string")
    assert collocations.collocations(few).count() == 0


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    monkeypatch.setattr(collocations, "SIDE", 8)
    monkeypatch.setattr(collocations, "GRID", 3)
    monkeypatch.setattr(collocations, "DENSE", 20)
    rng = np.random.default_rng(2)
    left, right = (rng.geometric(0.08, 5000) - 1 for _ in range(2))
    got = collocations.count_pairs(left, right)
    assert Counter(dict(zip(zip(*[x.tolist() for x in got[:2]]), got[2].tolist()))) == Counter(zip(left.tolist(), right.tolist()))
    assert len(got[0]) == len(set(zip(left.tolist(), right.tolist())))
