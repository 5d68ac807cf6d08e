"""Secrets in texts, found through an inverted index of trigrams.

Each rule's regular expression implies a Boolean query over trigrams that any match
must contain.  The index lists, for the trigrams that some query asks for, the texts
that have them.  These lists are intersected and united as a rule's query asks, and only
the texts that remain are searched with its expression.  A rule without mandatory trigrams
scans every text.  All of it runs as Spark expressions, in time that grows little faster
than the texts and their matches.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridity.llm.tables import stored

MAX_STRINGS = 64
BLOCK_TEXTS = 10_000
CHUNK = 256


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("url_login", r"[a-z][a-z0-9+.-]*://[^\s/:@]+:[^\s/:@]+@"),
)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset


def _all(parts) -> object:
    """Conjunction of queries; None stands for a query that always holds."""
    found = frozenset(p for p in parts if p is not None)
    return next(iter(found)) if len(found) == 1 else AllOf(found) if found else None


def _any(parts) -> object:
    found = set(parts)
    if None in found or not found:
        return None
    wanted = {q: q.parts if isinstance(q, AllOf) else frozenset([q]) for q in found}
    # A query that asks for all that another does and more adds nothing.
    found = {q for q, own in wanted.items() if not any(other < own for other in wanted.values())}
    return next(iter(found)) if len(found) == 1 else AnyOf(frozenset(found))


def _containing(strings: set[str]) -> object:
    """Query for texts that contain one of the strings."""
    return _any(_all(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _analyse(items) -> tuple[set[str] | None, object]:
    """The only strings that a part of an expression matches, if few, and its query."""
    strings, queries, exact = {""}, [], True
    for code, value in items:
        inner: set[str] | None = None
        query = None
        if code is op.LITERAL:
            inner = {chr(value).lower()}
        elif code is op.SUBPATTERN:
            inner, query = _analyse(value[-1])
        elif code is op.BRANCH:
            parts = [_analyse(p) for p in value[1]]
            if all(p[0] is not None for p in parts):
                inner = set().union(*(p[0] for p in parts))
            query = _any(p[1] for p in parts)
        elif code is op.IN and all(c is op.LITERAL for c, _ in value):
            inner = {chr(v).lower() for _, v in value}
        elif code is op.MAX_REPEAT:
            low, high, part = value
            repeated, query = _analyse(part)
            if repeated is not None and high == 1:
                inner = repeated | {""}
            elif repeated is not None and low == high and low * max(map(len, repeated)) < 16:
                inner = {"".join(p) for p in product(repeated, repeat=low)}
            query = query if low else None
        grown = None if inner is None else {a + b for a in strings for b in inner}
        if grown is None or len(grown) > MAX_STRINGS:
            queries += [_containing(strings), query]
            strings, exact = {""}, False
        else:
            strings = grown
    queries.append(_containing(strings))
    return strings if exact else None, _all(queries)


def trigram_query(pattern: str) -> object:
    """The Boolean query over lower-case trigrams that every text with a match
    satisfies: a trigram, AllOf, AnyOf, or None if there is no mandatory trigram."""
    return _analyse(parser.parse(pattern))[1]


def query_trigrams(query: object) -> set[str]:
    if isinstance(query, (AllOf, AnyOf)):
        return set().union(*map(query_trigrams, query.parts))
    return {query} if query else set()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Numbers, none below zero, combined from the first to each one in turn.

    They are combined in blocks first, so that a long array of n takes n ** 1.5 steps, not n ** 2.
    """

    def fold(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), combine)

    def blockwise(v: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(v))).cast("int")

        def up_to(blocks: Column) -> Column:
            def one(i: Column, wide: Column) -> Column:
                block = F.floor(i / wide).cast("int")
                return combine(fold(F.slice(blocks, 1, block)), fold(F.slice(v, block * wide + 1, i - block * wide + 1)))

            return _let(width, lambda wide: F.transform(v, lambda _, i: one(i, wide)))

        return _let(F.transform(F.sequence(F.lit(1), F.size(v), width), lambda at: fold(F.slice(v, at, width))), up_to)

    return _let(values, lambda v: F.when(F.size(v) > 0, blockwise(v)).otherwise(v))


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """All spans of a rule, from the lengths of its matches and of the text between them."""

    def lengths(group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), F.length)

    def spans(matches: Column, sizes: Column) -> Column:
        gaps = F.slice(F.transform(F.split(text, rule.pattern, -1), F.length), 1, F.size(matches))
        ends = _running(F.zip_with(gaps, matches, lambda gap, match: gap + match), lambda a, b: a + b)
        found = F.zip_with(
            F.arrays_zip(matches.alias("length"), sizes.alias("size")),
            ends,
            lambda match, end: F.struct(
                (end - match["length"]).alias("start"),
                F.lit(order).alias("rule"),
                end.alias("end"),
                F.lit(rule.kind).alias("kind"),
                match["size"].alias("size"),
            ),
        )
        return F.filter(found, lambda span: span["size"] >= rule.least)

    return _let(lengths(0), lambda matches: spans(matches, lengths(rule.group) if rule.group else matches))


def posting_lists(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """(block, postings): for each block of texts (column ``text``), a map from every trigram that
    occurs in it to the hashes of the texts that contain it, letters in lower case.

    Blocks hold about BLOCK_TEXTS texts each, so no list grows with the corpus.
    """
    blocks = texts.count() // BLOCK_TEXTS + 1
    wanted = F.array(*map(F.lit, trigrams))
    held = _let(F.lower("text"), lambda low: F.filter(wanted, lambda trigram: F.contains(low, trigram)))
    found = texts.select(F.xxhash64("text").alias("text_key"), F.explode(held).alias("trigram"))
    lists = found.groupBy(F.pmod("text_key", F.lit(blocks)).alias("block"), "trigram").agg(
        F.collect_set("text_key").alias("texts")
    )
    entries = F.collect_list(F.struct("trigram", "texts"))
    return lists.groupBy("block").agg(F.map_from_entries(entries).alias("postings"))


def _satisfying(query: object, postings: Column) -> Column:
    """The texts that satisfy a query: posting lists intersected for AllOf and united for AnyOf."""
    if isinstance(query, str):
        return F.coalesce(F.element_at(postings, F.lit(query)), F.array().cast("array<bigint>"))
    parts = [_satisfying(q, postings) for q in sorted(query.parts, key=str)]
    return reduce(F.array_intersect if isinstance(query, AllOf) else F.array_union, parts)


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(text_key, kinds): the rules whose trigram queries a text satisfies."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    queries = {kind: q for kind, q in queries.items() if q is not None}
    trigrams = sorted(set().union(*map(query_trigrams, queries.values())))
    found = [
        F.struct(F.lit(kind).alias("kind"), _satisfying(q, F.col("postings")).alias("texts")) for kind, q in queries.items()
    ]
    rows = posting_lists(docs.select("text"), trigrams).select(F.explode(F.array(*found)).alias("found"))
    rows = rows.select("found.kind", F.explode("found.texts").alias("text_key"))
    return rows.groupBy("text_key").agg(F.collect_set("kind").alias("kinds"))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` with a column ``secrets``: spans (start, rule, end, kind,
    size) in code points, the end exclusive, sorted by start and then by rule.

    Matches of one rule don't overlap, those of different rules may.  NULL and empty
    texts have none.  Rows are independent: repeated ones are each searched.  A column
    ``secrets`` of the input is replaced; any others are kept, whatever their names.
    """
    kept = stored(candidates(docs, rules), "secret-candidates")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_key"))
    joined = rows.join(kept, "text_key", "left")
    text, spans = F.coalesce("row.text", F.lit("")), []
    for order, rule in enumerate(rules):
        held = F.rlike(text, F.lit(rule.pattern))
        if trigram_query(rule.pattern) is not None:
            held = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) & held
        spans.append(F.when(held, _spans(text, rule, order)))
    found = joined.select("row", F.sort_array(F.flatten(F.array_compact(F.array(*spans)))).alias("found"))
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c != "secrets"]
    return found.select(*own, F.col("found").alias("secrets"))


def masked(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with each secret span replaced; overlapping spans become one mask."""

    def replaced(chunks: Column, spans: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / CHUNK).cast("int")
            part = F.array_join(F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1), "")
            return F.substring(part, start - first * CHUNK + 1, end - start)

        def piece(span: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(reached, i - 1)).otherwise(0)
            return F.when(span["start"] >= before, F.concat(between(before, span["start"]), F.lit(mask))).otherwise("")

        rest = between(F.element_at(reached, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    # Cut once, so that no piece is looked for from the start of the text.
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    ends = _running(F.transform(secrets, lambda span: span["end"]), lambda a, b: F.greatest(a, b))
    whole = _let(chunks, lambda c: _let(secrets, lambda s: _let(ends, lambda reached: replaced(c, s, reached))))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)


def mask_secrets(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every secret in its texts masked and no other change.

    A column ``secrets`` of the input stays as it is.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = find_secrets(rows, **options).select("row", masked(F.col("text"), F.col("secrets")).alias("masked"))
    return found.select(*(F.col("masked") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns)).toDF(*docs.columns)
