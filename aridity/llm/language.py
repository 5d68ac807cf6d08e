"""Language identification by compression.

A sample of each language's text becomes a raw-content zstandard dictionary.  A
text compresses best with the dictionary of its own language, since more of its
letter sequences are found there.  Texts are compressed in blocks, so that a long
text can't serve as its own dictionary and every part of it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"
BLOCK = 4096


def language_samples(docs: DataFrame, *, sample_bytes: int = 64_000, excerpt: int = 2_000) -> dict[str, bytes]:
    """Up to ``sample_bytes`` of text for each language of ``docs`` (text, lang).

    Excerpts of at most ``excerpt`` characters come from documents picked by a hash, as many
    as fill the sample about twice over.  A hash also chooses where in its text an excerpt starts, so that shared
    headers don't fill a sample, and which excerpts go in first.
    """
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - excerpt, F.lit(0)) + 1).cast("int") + 1
    known = docs.where("lang is not null and text is not null").select("lang", F.substring("text", start, excerpt).alias("part"))
    known = known.withColumn("place", F.pmod(F.xxhash64("part"), F.lit(1_000_000)))
    sizes = known.groupBy("lang").agg(F.sum(F.octet_length("part")).alias("bytes"))
    shares = {r["lang"]: 2 * sample_bytes / max(r["bytes"], 1) for r in sizes.collect()}
    if not shares:
        return {}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    picked = known.where(F.col("place") < share * 1_000_000 + 1).distinct()
    samples: dict[str, bytes] = {lang: b"" for lang in shares}
    for r in sorted(picked.collect(), key=lambda r: (r["lang"], r["place"], r["part"])):
        samples[r["lang"]] += r["part"].encode("utf-8", "replace") + b"\n"
    return {lang: s[:sample_bytes] for lang, s in samples.items()}


class CompressionClassifier:
    """Picks the language whose dictionary gives the smallest output."""

    def __init__(self, samples: dict[str, bytes], level: int = 6):
        self.languages = sorted(samples)
        self.compressors = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.compressors.append(
                zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False)
            )

    def classify(self, text: str | None) -> tuple[str, float]:
        """The best language and its margin: the share by which the runner-up's output is larger."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = text.lower().encode("utf-8", "replace")
        blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = sorted(
            (sum(len(c.compress(b)) for b in blocks), lang) for lang, c in zip(self.languages, self.compressors)
        )
        margin = 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], margin


def identify_language(text: Column, samples: dict[str, bytes], min_margin: float = 0.01) -> Column:
    """A struct for each whole text: ``lang``, ``score`` (the margin, 0 to 1) and
    ``accepted``, false where the margin is under ``min_margin``.

    NULL texts and texts without a letter are undetermined with score 0; so is every
    text when no language was learned.  Ties go to the language first in order.
    """
    lower = {lang: s.decode("utf-8", "ignore").lower().encode() for lang, s in samples.items() if s}
    schema = StructType(
        [StructField("lang", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())]
    )

    @F.pandas_udf(schema)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(lower)
        for texts in batches:
            found = pd.DataFrame([classifier.classify(t) for t in texts], columns=["lang", "score"])
            yield found.assign(accepted=(found["score"] >= min_margin) & (found["lang"] != UNDETERMINED))

    return identify(text)
