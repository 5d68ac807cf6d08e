"""Quality rules whose cutoffs are certified on labelled documents.

Each rule compares one statistic of a text with a cutoff.  A ladder of LADDER
steps tightens the cutoffs of all rules together, from values that only junk
reaches to strict ones.  Within a stratum (a language, by default) the ladder is
climbed as long as an exact binomial test on its labelled good documents shows
that at most ``risk`` of the good documents are rejected.  Steps are tested in a
fixed order and the climb ends at the first failure, so they need no correction
among themselves; the strata share the error level evenly (Bonferroni).  With
probability ``1 - error`` every stratum's false rejection rate is then within
``risk``.  That covers only documents that pass the base rules; what those reject,
good short texts included, comes on top.  A stratum with too few labels has no certified step and rejects nothing.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aridity.llm.statistics import text_counts
from aridity.llm.tables import stored

LADDER = 12

# Rule: (loosest cutoff, strictest cutoff); a text is rejected above the cutoff.
RULES = {
    "symbols_per_word": (2.0, 0.1),
    "marks_per_word": (1.5, 0.1),
    "upper_share": (0.95, 0.3),
    "repeated_share": (0.5, 0.2),
    "dup_line_share": (0.9, 0.3),
    "sameness": (0.95, 0.65),
}


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def rule_values(counts: Column) -> dict[str, Column]:
    """The statistic of each rule from a struct of text counts."""
    n = counts["n_words"]
    return {
        "symbols_per_word": _share(counts["n_symbols"], n),
        "marks_per_word": _share(counts["n_marks"], n),
        "upper_share": _share(counts["n_upper"], counts["n_upper"] + counts["n_lower"]),
        "repeated_share": _share(counts["n_repeat_words"], n),
        "dup_line_share": _share(counts["n_dup_lines"], counts["n_lines"]),
        "sameness": _share(n - counts["n_distinct_words"], n),
    }


def rejecting_step(counts: Column) -> Column:
    """The first ladder step (1 to LADDER) that rejects a text; LADDER + 1 if none does.

    Cutoffs run geometrically from the loosest to the strictest value.
    """
    steps = []
    for name, value in rule_values(counts).items():
        loose, strict = RULES[name]
        ratio = math.log(strict / loose) / (LADDER - 1)
        step = F.floor(F.log(value / F.lit(loose)) / F.lit(ratio)) + 2
        steps.append(F.when(value <= strict, LADDER + 1).otherwise(F.greatest(step, F.lit(1))))
    return F.least(*steps, F.lit(LADDER + 1)).cast("long")


def base_failed(counts: Column) -> Column:
    """Texts too short to judge, or with over half of their words in repeated passages."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n trials of probability p."""
    log_p, log_q = math.log(p), math.log1p(-p)
    logs = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * log_p + (n - i) * log_q
        for i in range(k + 1)
    ]
    top = max(logs)
    return math.exp(top) * sum(math.exp(x - top) for x in logs)


def certified_step(rejected_at: dict[int, int], risk: float, level: float) -> int:
    """The last ladder step up to which every step's false rejection rate is
    shown to be at most ``risk``; 0 if not even the first is.

    ``rejected_at`` counts the good documents by their first rejecting step.
    """
    n, lost, best = sum(rejected_at.values()), 0, 0
    for step in range(1, LADDER + 1):
        lost += rejected_at.get(step, 0)
        if lost > risk * n or binomial_tail(lost, n, risk) > level:
            break
        best = step
    return best


def certified_steps(
    judged: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05
) -> DataFrame:
    """One row per stratum of ``judged`` (doc_id, stratum, failed, step) that has
    labelled good documents: (stratum, certified).

    Labels that are NULL, and documents that the base rules reject, don't count.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    found = (
        judged.where(~F.col("failed"))
        .join(good, "doc_id", "left_semi")
        .groupBy("stratum", "step")
        .agg(F.count("*").alias("n"))
    )
    found = stored(found, "quality-ladder")
    strata = max(1, found.select("stratum").distinct().count())

    def climb(rows: pd.DataFrame) -> pd.DataFrame:
        step = certified_step(dict(zip(rows["step"], rows["n"])), risk, error / strata)
        return pd.DataFrame({"stratum": [rows["stratum"].iloc[0]], "certified": [step]})

    schema = StructType([StructField("stratum", StringType()), StructField("certified", LongType())])
    return stored(found.groupBy("stratum").applyInPandas(climb, schema), "quality-steps")


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    risk: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """One row per document: doc_id, its text counts, ``base_failed``, the ladder
    step that rejects it, its stratum's certified step, and ``kept``.

    NULL and empty texts have no words and fail the base rules.  Rows without a
    stratum form one of their own.  Repeated rows are judged alike, each on its own.
    An empty corpus gives no rows; without labels only the base rules reject.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        text_counts(F.col("text")).alias("counts"),
    )
    c = F.col("counts")
    judged = stored(
        counted.select("*", base_failed(c).alias("failed"), rejecting_step(c).alias("step")), "quality-counts"
    )
    certified = certified_steps(judged, labels, risk, error)
    passed = ~F.col("failed") & (F.col("step") > F.coalesce("certified", F.lit(0)))
    return judged.join(certified, "stratum", "left").select(
        "doc_id",
        "counts.n_words",
        "counts.word_chars",
        "counts.n_symbols",
        "counts.n_dup_lines",
        "counts.n_repeat_words",
        F.col("failed").alias("base_failed"),
        passed.alias("kept"),
        "stratum",
        "step",
        F.coalesce("certified", F.lit(0)).alias("certified_step"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns.

    Rows with equal or NULL doc_id stay as long as one of that id is kept.
    """
    kept = judge_quality(docs, labels, **options).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")
