"""Quality rules and the rule ensemble, against plain counts and labels made for the test."""

from __future__ import annotations

import re
from math import comb

import pytest
from pyspark.sql import functions as F

from aridity.llm import quality_rules, rule_ensemble
from aridity.llm.statistics import count_text
from tests.llm.conftest import ODD_TEXTS, prose


def plain_counts(text):
    text = text or ""
    find = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words = find(text)
    lines = [x for x in text.split("\n") if find(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    marked = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, sum(x in lines[:i] for i, x in enumerate(lines)), len(marked)


@pytest.mark.parametrize(
    "text",
    [*ODD_TEXTS[:6], "a a a a a", "a b c d a b c\n\nx\nx\n x", "#1 | <b>\x1cc\x85d\xa0e\n#1 | <b>", prose(1, 90, "ab")],
)
def test_counts_match_plain_ones(text):
    assert count_text(text)[:5] == plain_counts(text)


def test_binomial_tail_is_exact():
    for k, n, p in [(0, 10, 0.05), (3, 40, 0.1), (40, 40, 0.3)]:
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality_rules.binomial_tail(k, n, p) == pytest.approx(exact)


def test_certified_step_stops_at_the_first_failure():
    last = quality_rules.LADDER + 1
    assert quality_rules.certified_step({last: 20}, 0.05, 0.05) == 0  # too few labels
    assert quality_rules.certified_step({last: 500}, 0.05, 0.05) == quality_rules.LADDER
    assert quality_rules.certified_step({4: 100, last: 400}, 0.05, 0.05) == 3


def junk(seed):
    return " ".join(w + "###" for w in prose(seed, 80).split())


def test_rules_reject_junk_and_keep_clean_text(spark, corpus):
    rows = [(i, prose(i, 80)) for i in range(150)] + [(i, junk(i)) for i in range(150, 200)]
    rows += [(200 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(0, prose(0, 80))]
    docs = corpus(rows).withColumn("n_words", F.lit("clash")).withColumn("counts", F.lit(1))
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, labels).collect()
    assert len(judged) == len(rows)
    kept = {r["doc_id"] for r in judged if r["kept"]}
    assert kept == set(range(150))
    assert quality_rules.keep_good(docs, labels).columns == docs.columns
    assert quality_rules.keep_good(docs, labels).count() == 151
    without = quality_rules.judge_quality(docs, labels.limit(0)).where("kept")
    assert without.where("doc_id between 150 and 199").count() == 50
    assert quality_rules.judge_quality(docs.limit(0), labels).count() == 0


def test_tree_rules_follow_each_branch():
    printed = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 0.5)
   Predict: 0.0
  Else (feature 0 > 0.5)
   If (feature 1 <= 2.0)
    Predict: 1.0
   Else (feature 1 > 2.0)
    Predict: 0.0
"""
    rules = {str(r) for r in rule_ensemble.tree_rules(printed, ["a", "b"])}
    assert rules == {"a <= 0.5", "a > 0.5", "a > 0.5 and b <= 2", "a > 0.5 and b > 2"}


def test_ensemble_scores_held_out_documents(spark, corpus):
    rows = [(i, prose(i, 40 + i % 50) if i % 3 else junk(i)) for i in range(300)]
    rows += [(300 + i, t) for i, t in enumerate(ODD_TEXTS)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    scored, ensemble = rule_ensemble.score_quality(corpus(rows), labels, learn_from=F.col("doc_id") % 2 == 0)
    scores = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(1, 300, 2))
    assert 0 < len(ensemble.weights) < 60
    none, _ = rule_ensemble.score_quality(corpus(rows[:3]), labels.limit(0), learn_from=F.lit(True))
    assert {r["score"] for r in none.collect()} == {0.5}
