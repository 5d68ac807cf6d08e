"""Turns raw documents into clean, tokenised training text, stage by stage.

Each stage reads what the one before it wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.llm import bpe, decontaminate, jobs, ngram_join, quality_rules, secrets
from aridity.llm.tables import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the certified quality rules accept.

    Texts under 50 words or mostly repeated go too, good ones included: the certified
    limit of false rejections covers only documents that pass the base rules.  NULL and empty texts
    go as too short.  Repeated rows are judged alike.
    """
    return quality_rules.keep_good(docs, jobs.table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by a Jaccard similarity of 80 % in five-word shingles.

    NULL texts and texts without words are similar to nothing, so they stay.
    """
    return ngram_join.drop_near_duplicates(docs, percent=80, width=5)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain items of the benchmark, repeated rows included.

    NULL and empty texts, and items under five words, match nothing.
    """
    return decontaminate.drop_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def secret_masks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in texts; ``n_chars`` follows the new text.  Every row stays, NULL texts as they are."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document and the text they decode to; none and an empty text for a NULL one."""
    coded = bpe.encode_and_decode(F.col("text"), jobs.tokenizer_json())
    return docs.select("doc_id", "lang", "source", coded.alias("coded")).select(
        "doc_id", "lang", "source", F.size("coded.ids").alias("n_tokens"), F.col("coded.ids").alias("token_ids"), "coded.decoded"
    )


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_masks", secret_masks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
