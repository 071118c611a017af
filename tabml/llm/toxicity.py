"""Score toxicity with a weighted finite-state grammar over clauses.

Five small transducers read the words of a clause: insults, threats, targets,
negation and reported speech. Their composition is one automaton whose end
state names the kind of clause, such as an insult aimed at someone or a denied
insult. Each kind has a weight, the share of toxic documents among labelled
documents that hold such a clause, and a document scores as its worst clause.

Insults are word beginnings. They are learned from labelled documents, beside a
short list that holds without any labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

TRAIN_ROWS = 8_000
MIN_DOCS = 3
PURITY = 0.9
PRIOR_DOCS = 2.0
STEM_LETTERS = range(3, 9)

#: Words of the grammar in English, German, French and Spanish; each stands for the named symbol.
INSULTS = "idiot moron imbecile scumbag dumbass dummkopf vollidiot connard connasse gilipollas pendejo"
LEXICON = {
    "intent": "will gonna shall going werde vais voy",
    "harm": "kill hurt destroy beat strangle stab töten umbringen tuer frapper matar golpear",
    "target": "you your u he she they them him her du dich dir ihr sie tu toi vous te tú usted ustedes él ella",
    "negation": "not never no n't don't isn't aren't nicht kein keine nie ne pas jamais nunca",
    "report": "said says saying wrote claimed called quote sagte schrieb nannte dit disait écrit dijo escribió",
}
#: What each transducer does with a symbol: state -> symbol -> next state. Symbols not listed leave the state as it is.
TRANSDUCERS = {
    "insult": {0: {"insult": 1}},
    "threat": {0: {"intent": 1}, 1: {"harm": 2}},
    "target": {0: {"target": 1}},
    "negation": {0: {"negation": 1, "insult": 3, "harm": 3}, 1: {"insult": 2, "harm": 2}},
    "report": {0: {"report": 1, "insult": 2, "harm": 2}},
}
#: A clause's weight where no labelled document holds such a clause.
PRIORS = {"insult": 0.8, "threat": 0.8, "target": 0.1, "denied": -0.4, "reported": -0.4}

CLAUSE = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def compose(transducers: dict[str, dict]) -> dict[tuple, dict[str, tuple]]:
    """One automaton that runs all transducers side by side: state -> symbol -> next state."""
    symbols = {s for t in transducers.values() for moves in t.values() for s in moves}
    start = (0,) * len(transducers)
    table, todo = {}, [start]
    while todo:
        state = todo.pop()
        if state not in table:
            table[state] = {
                s: tuple(t.get(q, {}).get(s, q) for q, t in zip(state, transducers.values())) for s in symbols
            }
            todo += table[state].values()
    return table


def kind(state: tuple) -> tuple[str, ...]:
    """What a clause is that ended in this state; empty for a clause without insult or threat."""
    ended = dict(zip(TRANSDUCERS, state))
    attack = ["insult"] * (ended["insult"] == 1) + ["threat"] * (ended["threat"] == 2)
    if not attack:
        return ()
    found = {"target": ended["target"] == 1, "denied": ended["negation"] == 2, "reported": ended["report"] == 1}
    return (*attack, *[k for k, there in found.items() if there])


@dataclass
class Grammar:
    """The learned insults and the weights of the kinds of clause."""

    stems: list[str] = field(default_factory=list)
    weights: dict[tuple[str, ...], float] = field(default_factory=dict)
    clean: float = 0.01

    def __post_init__(self):
        self.words = {w: s for s, words in LEXICON.items() for w in words.split()}
        self.words |= dict.fromkeys(INSULTS.split(), "insult")
        self.table = compose(TRANSDUCERS)
        begins = [re.escape(s.strip()) + r"\b" * s.endswith(" ") for s in sorted(self.stems, key=len, reverse=True)]
        whole = [re.escape(w) + r"\b" for w in [*INSULTS.split(), *LEXICON["harm"].split()]]
        self.attack = re.compile(r"(?<![^\W\d_])(?:" + "|".join([*begins, *whole]) + ")")
        self.insult = re.compile("|".join(begins) or "(?!)")

    def clauses(self, text: str | None) -> Iterator[tuple[str, ...]]:
        """The kind of each clause that insults or threatens, in order. Other clauses are passed over unread."""
        text = (text or "").lower()
        done = 0
        while found := self.attack.search(text, done):
            begin = done
            for gap in CLAUSE.finditer(text, done, found.start()):
                begin = gap.end()
            gap = CLAUSE.search(text, found.end())
            done = gap.end() if gap else len(text)
            state = (0,) * len(TRANSDUCERS)
            for word in WORD.findall(text, begin, gap.start() if gap else done):
                symbol = self.words.get(word) or ("insult" if self.insult.match(word) else None)
                state = self.table[state].get(symbol, state)
            if made := kind(state):
                yield made

    def weight(self, made: tuple[str, ...]) -> float:
        return self.weights.get(made, prior(made))

    def score(self, text: str | None) -> float:
        """From 0 to 1; the weight of the worst clause, or ``clean`` if none insults or threatens."""
        return max(map(self.weight, set(self.clauses(text))), default=self.clean)


def prior(made: tuple[str, ...]) -> float:
    return min(0.95, max(0.05, sum(PRIORS[part] for part in made)))


def _stems(text: str | None) -> set[str]:
    """The beginnings of a text's words; a whole word ends in a blank."""
    words = set(WORD.findall((text or "").lower()))
    return {w[:n] for w in words for n in STEM_LETTERS if len(w) >= n} | {f"{w} " for w in words if len(w) > 2}


def choose_stems(found: dict[str, set[int]]) -> list[str]:
    """Few stems that cover the toxic documents they were found in: the widest first, of equals the longest."""
    chosen, left = [], set().union(*found.values()) if found else set()
    while left:
        stem = max(found, key=lambda s: (len(found[s] & left), len(found[s]), len(s), s))
        if len(found[stem] & left) < MIN_DOCS:
            break
        chosen.append(stem)
        left -= found[stem]
        found = {s: d for s, d in found.items() if len(d & left) >= MIN_DOCS}
        if not found:
            break
    return chosen


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    train_rows: int = TRAIN_ROWS,
) -> Grammar:
    """Learn a grammar from labelled documents.

    ``train_rows`` bounds the labelled rows that are used; of more, an even
    sample is taken by the hash of their ids. Rows without an id or a label are
    passed over. With no labels at all, the built-in words and weights hold.
    """
    usable = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("toxic"))
    sample = usable.dropna().distinct().orderBy(F.xxhash64("id"), "id").limit(train_rows)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("body"))
    train = texts.join(F.broadcast(sample), "id").persist()

    def stems(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            rows["stem"] = [sorted(_stems(t)) for t in rows["body"]]
            rows["doc"] = rows["id"].astype("string")
            yield rows[["doc", "toxic", "stem"]]

    found = train.mapInPandas(stems, "doc string, toxic int, stem array<string>")
    toxic = F.col("toxic") == 1
    counts = found.select("doc", "toxic", F.explode("stem").alias("stem")).groupBy("stem").agg(
        F.count_if(toxic).alias("bad"), F.count("*").alias("n"),
        F.collect_list(F.when(toxic, F.xxhash64("doc"))).alias("docs"),
    )
    pure = counts.where((F.col("bad") >= MIN_DOCS) & (F.col("bad") >= PURITY * F.col("n")))
    grammar = Grammar(choose_stems({r["stem"]: set(r["docs"]) for r in pure.select("stem", "docs").collect()}))

    def kinds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            rows["kind"] = [sorted({" ".join(k) for k in grammar.clauses(t)} or {""}) for t in rows["body"]]
            yield rows[["toxic", "kind"]]

    seen = train.mapInPandas(kinds, "toxic int, kind array<string>")
    for row in seen.select("toxic", F.explode("kind").alias("kind")).groupBy("kind").agg(
        F.count_if(toxic).alias("bad"), F.count("*").alias("n")
    ).collect():
        made = tuple(row["kind"].split())
        share = (row["bad"] + PRIOR_DOCS * (prior(made) if made else 0.01)) / (row["n"] + PRIOR_DOCS)
        if made:
            grammar.weights[made] = share
        else:
            grammar.clean = min(0.45, share)
    train.unpersist()
    return grammar


def toxicity(grammar: Grammar, text_col: str = "text"):
    """Column: the score of every whole text. Null and empty texts hold no clause and score ``grammar.clean``."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.score(t) for t in texts], dtype=float)

    return score(F.col(f"`{text_col}`"))
