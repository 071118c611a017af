"""Clean and tokenize a corpus of documents in five stages.

Each stage takes (spark, docs, root): the documents that the stage before it
kept, and the folder of the other tables. All but the last return documents
with their own columns. ``run`` writes each stage's result to shared storage
and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import bpe, decontamination, exact_dedup, simhash, toxicity
from tabml.llm.common import fresh_names, from_files, table, without_rows, written
from tabml.llm.queries import TOKENIZER_FILE, learned_grammar


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity."""
    return docs.where(toxicity.toxicity(learned_grammar(spark, root)) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that differs in white space at most."""
    docs = from_files(docs)
    return without_rows(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by close fingerprints."""
    docs = from_files(docs)
    return without_rows(docs, simhash.near_duplicates(docs).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of whose words under a twentieth stand in passages of benchmark items."""
    docs = from_files(docs)
    found = decontamination.contamination(docs, table(spark, root, "benchmark"))
    return without_rows(docs, found.where(decontamination.is_contaminated()))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their token ids, the number of these, and the text that they decode to."""
    ids, decoded, n = fresh_names(docs, ["token_ids", "decoded", "n_tokens"])
    encoded = bpe.encode_texts(docs, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}", "text", ids, decoded)
    return encoded.withColumn(n, F.size(ids).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
