"""The operators applied to the tables of a folder: each job takes (spark, root) and returns a DataFrame.

Every job covers its whole table. The operators keep their own outputs; jobs
here reduce texts, spans and lists of ids to digests that are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import (
    bpe,
    collocations,
    decontamination,
    exact_dedup,
    html_extraction,
    manifest,
    packing,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from tabml.llm.common import table
from tabml.session import new_run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by the checksum of their id; labels of these are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learned_grammar(spark: SparkSession, root: str) -> toxicity.Grammar:
    """The toxicity grammar, fitted on the labelled documents that are not held out."""
    return toxicity.fit(table(spark, root, "documents"), table(spark, root, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be toxic: doc_id, held_out, score, predicted."""
    score = toxicity.toxicity(learned_grammar(spark, root))
    scored = table(spark, root, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, and how many of their words stand in such passages."""
    found = decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
        F.size(F.array_except("near_items", "items")).cast("long").alias("n_near_items"),
    )


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text that they decode to."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    docs = table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, path, "text", "ids", "decoded")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id that it is linked to, itself included."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return found.select(F.col("id").alias("doc_id"), fingerprint, "component_id")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts: the row that stays, the group's size and the text's digest."""
    found = exact_dedup.exact_duplicates(table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets. Each document stands for a repository and its source for the owner."""
    found = secret_scan.find_secrets(table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "live")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), number("assign"), number("access"), number("hex"),
        F.sha2(secret_scan.described(base), 256).alias("base_sha256"),
        secret_scan.described(F.col("spans")).alias("spans"), number("live"), "n_examples",
    )


#: Sections of the sites in the pages table that are wanted or not.
URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep by their URL: page_id, host, path, the rule that fits, verdict and score."""
    found = url_filter.judge_urls(table(spark, root, "pages"), URL_RULES)
    return found.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")


def sharded_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Where each document goes: its shard, and its place there. Shards hold nearly equal bytes."""
    records = sharding.measured(table(spark, root, "documents"))
    mapping = sharding.slot_map(sharding.slot_bytes(records), shards)
    mapping = sharding.save_map(mapping, new_run_dir(spark, "llm/slot_maps"), 1)
    return sharding.placed(records, mapping).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def token_counts_of_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many unigram pieces each document has: doc_id, n_tokens."""
    pieces = token_counts.vocabulary(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{PIECES_FILE}")
    docs = table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, F.col("text"), pieces, "n_tokens").select("doc_id", "n_tokens")


def extracted_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    pages = table(spark, root, "pages")
    field = html_extraction.learn_from_markup(pages)
    return pages.select("page_id", "url", html_extraction.main_text(field).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which training sequence each piece of each document stands in, and where: one row for each piece."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    pieces = packing.cut_texts(table(spark, root, "documents"), path, "doc_id", "text")
    return packing.pack(pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the manifest of the table, and whether its current fields still lead to the root.

    To show what a check finds, about a seventh of the documents are checked with
    a changed n_chars.
    """
    docs = table(spark, root, "documents")
    fields = {c: F.col(c) for c in ["doc_id", "source", "lang", "n_chars", "text"]}
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select(
        "doc_id", "lang", manifest.row_digest(*fields.values()).alias("leaf"),
        manifest.row_digest(*(fields | {"n_chars": changed}).values()).alias("now"),
    )
    proved = manifest.prove(leaves, "lang", ["doc_id"], "leaf")
    folded = manifest.folded(F.col("now"), F.col("steps")).alias("folded_root")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("steps")), 256).alias("proof_sha256"), folded
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that stand out most in each language of the documents: lang, rank, phrase, a, l, r, n, score."""
    return collocations.collocations(table(spark, root, "documents"))
