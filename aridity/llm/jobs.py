"""Corpus jobs: each takes a session and the folder of the raw tables.

Labels are learned only from documents outside the held-out quarter, which the
checksum of a document's id picks.  Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aridity.llm import (
    bpe,
    decontaminate,
    fill_in_middle,
    language,
    ngram_join,
    quality_rules,
    rule_ensemble,
    secrets,
    simhash,
    token_trie,
    wavelet,
)
from aridity.session import new_workspace

END_ID = 1
BASE_SECRETS = ("assign", "access", "hex")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """The quarter of documents that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    with open(tokenizer_path(name, folder), encoding="utf-8") as f:
        return f.read()


def kept_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and symbol counts of every document, and whether the certified rules keep it."""
    return quality_rules.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ensemble's probability that a document is of good quality."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scored, _ = rule_ensemble.score_quality(docs, labels, learn_from=~held_out())
    predicted = F.when(F.col("score") >= 0.7, 1).otherwise(0)
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the unigram model, to budget training runs."""
    pieces = token_trie.ranked_pieces(tokenizer_path("piece_bpe_32k.model"))
    counted = token_trie.token_counts(F.col("text"), pieces)
    return table(spark, folder, "documents").select("doc_id", counted.alias("n_tokens"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents' token ids written as wavelet matrices, and a summary read back from the files."""
    path, content = new_workspace(spark, "token-files"), tokenizer_json()
    wavelet.write_shards(
        table(spark, folder, "documents"), path, lambda: wavelet.library_encoder(content), end_id=END_ID
    )
    schema = StructType([StructField(n, LongType()) for n in ("doc_id", "start", "n_tokens", "ids_crc32")])
    shards = spark.read.schema(wavelet.SHARD_SCHEMA).parquet(path)
    return wavelet.map_shards(
        shards, lambda doc, start, ids: (doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())), schema
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest for the basic kinds."""
    found = secrets.find_secrets(table(spark, folder, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("secrets", lambda s: s["kind"].isin(*BASE_SECRETS))
    digest = F.sha2(written(basic).cast("binary"), 256)
    return found.select("doc_id", *map(number, BASE_SECRETS), digest.alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(F.col("text"), tokenizer_json())
    docs = table(spark, folder, "documents").select("doc_id", coded.alias("coded"))
    ids = F.array_join(F.col("coded.ids").cast("array<string>"), " ")
    return docs.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether its margin is wide enough to trust."""
    docs = table(spark, folder, "documents")
    samples = language.language_samples(docs.where(~held_out()))
    found = docs.select("doc_id", language.identify_language(F.col("text"), samples).alias("found"))
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark, with the share they cover."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document in hexadecimal digits, and its group of close ones."""
    found = simhash.similar_fingerprints(table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rearranged for filling in its middle, and of the text restored from that."""
    made = fill_in_middle.fill_in_middle(F.col("doc_id"), F.col("text"))
    docs = table(spark, folder, "documents").select("doc_id", made.alias("made"))
    restored = fill_in_middle.original_text(F.col("made.text"), F.col("made.form"))
    return docs.select(
        "doc_id",
        F.col("made.n_units").alias("n"),
        "made.form",
        "made.prefix_chars",
        "made.middle_chars",
        F.sha2(F.col("made.text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )
