"""A quality classifier made of few weighted rules.

A small forest of shallow trees is grown on statistics of labelled texts.  Every
path of a tree, from the root to each node, is a rule: a conjunction of
comparisons.  A logistic regression with an L1 penalty keeps few of them, and
those that have a weight become one Spark column expression, so scoring a corpus
runs no model code.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridity.llm.statistics import text_counts
from aridity.llm.tables import stored


def features(counts: Column) -> dict[str, Column]:
    """The statistics that rules compare; 0 where a text has nothing to divide by."""

    def per(part: str, whole: Column) -> Column:
        return F.when(whole > 0, counts[part] / whole).otherwise(F.lit(0.0))

    words, letters = counts["n_words"], counts["n_upper"] + counts["n_lower"]
    return {
        "words": F.log1p(words),
        "word_length": per("word_chars", words),
        "symbols": per("n_symbols", words),
        "marks": per("n_marks", words),
        "digits": per("n_digits", words),
        "upper": per("n_upper", letters),
        "repeated": per("n_repeat_words", words),
        "distinct": per("n_distinct_words", words),
        "dup_lines": per("n_dup_lines", counts["n_lines"]),
    }


@dataclass(frozen=True)
class Rule:
    """Comparisons (feature, "<=" or ">", threshold) that must all hold."""

    terms: frozenset[tuple[str, str, float]]

    def column(self) -> Column:
        held = F.lit(True)
        for name, sign, threshold in sorted(self.terms):
            held = held & ((F.col(name) <= threshold) if sign == "<=" else (F.col(name) > threshold))
        return held.cast("double")

    def __str__(self) -> str:
        return " and ".join(f"{n} {s} {t:.4g}" for n, s, t in sorted(self.terms))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules with an intercept; ``score`` is the probability of label 1."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(float(self.intercept))
        for rule, weight in self.weights.items():
            total = total + rule.column() * float(weight)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The rules of a tree from Spark's printed form, one for each branch taken."""
    rules, path = [], []
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if m:
            depth = len(m[1])
            path = [(d, t) for d, t in path if d < depth] + [(depth, (names[int(m[2])], m[3], float(m[4])))]
            rules.append(Rule(frozenset(t for _, t in path)))
    return rules


def fit_rules(
    rows: DataFrame, names: list[str], *, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7
) -> RuleEnsemble:
    """Fit on ``rows``: the columns ``names`` and ``label`` (0.0 or 1.0).

    With one label only, or no row, the score is the smoothed share of label 1.
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n, ones = sum(counts.values()), counts.get(1.0, 0)
    if not 0 < ones < n:
        return RuleEnsemble(_logit((ones + 1) / (n + 2)), {})
    vectors = VectorAssembler(inputCols=names, outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(
        featuresCol="statistics", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=seed
    ).fit(vectors)
    rules = sorted({r for t in forest.trees for r in tree_rules(t.toDebugString, names)}, key=str)
    if not rules:
        return RuleEnsemble(_logit(ones / n), {})
    held = rows.select("label", *(r.column().alias(f"rule_{i}") for i, r in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"rule_{i}" for i in range(len(rules))], outputCol="rules").transform(held)
    model = LogisticRegression(
        featuresCol="rules", regParam=penalty, elasticNetParam=1.0, maxIter=60, standardization=False
    ).fit(held)
    weights = {r: w for r, w in zip(rules, model.coefficients.toArray()) if w}
    return RuleEnsemble(model.intercept, weights)


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    learn_from: Column,
    max_learned: int = 50_000,
) -> tuple[DataFrame, RuleEnsemble]:
    """Score every document: (doc_id, score), and the fitted ensemble.

    Learns from labelled documents for which ``learn_from`` (an expression over
    doc_id) holds, about ``max_learned`` of them picked by a hash of their id when
    there are more.  NULL and empty texts count as texts without words and are
    scored too; repeated rows are scored alike.  NULL labels teach nothing.
    """
    counts = docs.select("doc_id", text_counts(F.col("text")).alias("counts"))
    known = features(F.col("counts"))
    table = stored(counts.select("doc_id", *(c.alias(n) for n, c in known.items())), "quality-statistics")
    wanted = labels.where(F.col("quality").isNotNull() & learn_from).select("doc_id", "quality")
    share = max_learned / max(wanted.count(), 1)
    if share < 1:
        wanted = wanted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    learned = table.join(wanted, "doc_id").select(*known, F.col("quality").cast("double").alias("label"))
    ensemble = fit_rules(stored(learned.coalesce(8), "quality-learned"), list(known))
    return table.select("doc_id", ensemble.score().alias("score")), ensemble
