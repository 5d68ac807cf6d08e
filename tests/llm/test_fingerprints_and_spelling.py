"""Close fingerprints, fill-in-the-middle texts and spelling variants, against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from aridity.llm import fill_in_middle, jobs, simhash, spelling
from tests.llm.conftest import ODD_TEXTS, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, linked):
    """The smallest place reachable from each, by comparing all pairs."""
    label = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if linked(values[a], values[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def write_documents(docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_fingerprints_of_documents(spark, corpus, tmp_path):
    r, texts = random.Random(3), [*ODD_TEXTS, "Same TEXT here now", "same text HERE now"]
    for seed in range(12):
        base = prose(seed, 300).split()
        for _ in range(6):
            words = list(base)
            words[r.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = corpus(list(enumerate(texts))).withColumn("print", F.lit("x")).withColumn("component", F.lit("x"))
    got = {x.doc_id: x for x in jobs.fingerprint_groups(spark, write_documents(docs, tmp_path)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    expected = components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert [got[i].component_id for i in range(len(texts))] == expected
    assert len(set(expected)) < len(expected) - 20


@pytest.mark.parametrize("most", [2_000_000, 3_000, 300])
def test_close_fingerprints_at_any_group_size(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "MOST_VARIANTS", most)
    r = random.Random(most)
    prints = {r.getrandbits(64) for _ in range(20)} | {0, 2**64 - 1, 2**63}
    for p in sorted(prints):
        for _ in range(15):
            flipped = p
            for bit in r.sample(range(64), r.randint(0, 5)):
                flipped ^= 1 << bit
            prints.add(flipped)
    prints = sorted(prints)
    rows = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = simhash.close_links(spark.createDataFrame(rows, "print long")).collect()
    at = {row[0]: i for i, row in enumerate(rows)}
    linked = {frozenset((at[x.a], at[x.b])) for x in links}
    whole = list(range(len(prints)))
    expected = components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert components(whole, lambda a, b: frozenset((a, b)) in linked) == expected


def test_no_documents_no_rows(corpus):
    none = corpus([(1, "a")]).limit(0)
    assert simhash.similar_fingerprints(none).isEmpty()
    assert spelling.spelling_variants(none).isEmpty()
    assert none.select(fill_in_middle.fill_in_middle(F.col("doc_id"), F.col("text"))).isEmpty()


def plain_middle(doc_id, text):
    """(n, form, prefix characters, middle characters, output), from slices of the text."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b, c = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(units), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_middle_texts_match_plain_slices(spark, corpus, tmp_path):
    r = random.Random(5)
    pieces = ["word", "é", " ", "\n", "<", "P>", "\U0001f600", "<P>", "x1"]
    texts = [*ODD_TEXTS, "<M>", "ends with <", *("".join(r.choices(pieces, k=r.randint(0, 20))) for _ in range(300))]
    folder = write_documents(corpus(list(enumerate(texts))).withColumn("made", F.lit(0)), tmp_path)
    got, forms = {x.doc_id: x for x in jobs.middle_texts(spark, folder).collect()}, Counter()
    for i, text in enumerate(texts):
        n, form, prefix, middle, output = plain_middle(i, text or "")
        sums = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text or "")]
        assert tuple(got[i]) == (i, n, form, prefix, middle, *sums)
        forms[form] += 1
    assert len(forms) == 3


def test_middle_texts_of_rows_without_an_id(corpus):
    docs = corpus([(None, "some words to cut")] * 2)
    made = docs.select(fill_in_middle.fill_in_middle(F.col("doc_id"), F.col("text")).alias("made"))
    restored = made.select(fill_in_middle.original_text(F.col("made.text"), F.col("made.form"))).collect()
    assert {x[0] for x in restored} == {"some words to cut"} and len(made.distinct().collect()) == 1


@pytest.mark.parametrize("marks", [(b"<P>", b"<P>", b"<M>"), (b"", b"<S>", b"<M>"), (b"<P>", b"S<", b"<M>")])
def test_sentinels_that_could_be_misread_are_refused(marks):
    with pytest.raises(ValueError):
        fill_in_middle.MiddleFormat(*marks)


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def plain_variants(texts, ratio):
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter()
    for w, n in runs.items():
        counts[re.sub("[A-Z]", lambda m: m[0].lower(), w)] += n
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    forms = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        rows.add((w, n, len(near[w]), forms.get(w), counts.get(forms.get(w)), root))
    return rows


@pytest.mark.parametrize("part_words", [20_000, 5])
def test_spelling_variants_match_all_pairs(corpus, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    r, texts = random.Random(9), [*ODD_TEXTS, "É" * 50, "Élevées élevées Élevées", "É" * 51 + " " + "É" * 50 + " " + "É" * 51]
    words = ["".join(r.choices("abcé", k=r.randint(7, 10))) for _ in range(12)]
    for word in list(words):
        for _ in range(6):
            at = r.randrange(len(word))
            word = r.choice([word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1 :]])
            words.append(word)
    texts += [f"{w.capitalize()} {w}, " * r.choice([1, 2, 11, 150]) for w in words]
    docs = corpus(list(enumerate(texts))).withColumn("word", F.lit(1)).withColumn("n", F.lit(1))
    got = spelling.spelling_variants(docs, ratio=5).select("word", "n", "n_near", "form", "form_n", "root").collect()
    expected = plain_variants(texts, 5)
    assert len(got) == len(expected) and {tuple(x) for x in got} == expected
    assert any(root not in (word, form) for word, _, _, form, _, root in expected)
