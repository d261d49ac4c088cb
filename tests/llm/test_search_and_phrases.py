"""Ranked search, phrases and fingerprints against plain versions on rows made up for these tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wavecast.llm import collocations, fingerprints, ranked_search
from wavecast.llm.words import BREAK, GAP, LETTER, Words, byte_kinds

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def odd_texts():
    """Texts of few different words, with repeats, copies, long and empty ones."""
    draw = random.Random(5)
    words = ["The", "the", "of", "Ärger", "x1", "naïve", "日本", "a\x85b", "é"] + [f"w{i}" for i in range(25)]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", "-"]) for _ in range(draw.randrange(1, 90))) for _ in range(150)]
    return [*texts, texts[0], texts[0], texts[1], "", None, " .,\n", "of the " * 4000, "x" * 3_000_000]


def test_words_are_found_across_blocks_with_equal_hashes(monkeypatch):
    monkeypatch.setattr("wavecast.llm.words.BLOCK_BYTES", 5)
    words = Words(["One two, TWO", None, "two one. éa"], byte_kinds(b" ", b",.\n"))
    assert words.spelled(np.arange(len(words))) == ["one", "two", "two", "two", "one", "éa"]
    assert words.counts.tolist() == [3, 0, 3]
    assert words.hashes[1] == words.hashes[2] == words.hashes[3] != words.hashes[0] == words.hashes[4]
    assert (np.diff(words.piece) > 0).tolist() == [False, True, True, False, True]
    assert {LETTER, GAP, BREAK} == {0, 1, 2}


def plain_search(documents, items, best):
    def terms(text):
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, c in counted:
            length = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms(text) if c[t])
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item, rank, None if missing else doc_id, -score) for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return rows


def test_search_equals_a_plain_one(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 300)  # several shards, lists of several blocks
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 4)
    documents = [(None if i == 7 else i, t) for i, t in enumerate(odd_texts)]
    items = [(1, "the w3 W3 naïve"), (2, "日本, x1 w5 w6 w7"), (3, None), (4, "nothing alike"), (5, odd_texts[0]), (None, "of")]
    found = ranked_search.ranked(spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, score string").repartition(3),
                                 spark.createDataFrame(items, "item_id long, text string"), best=6)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_search(documents, items, 6), key=str)


def test_search_in_empty_tables(spark):
    nothing, item = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked(nothing, item).count() == 0
    assert ranked_search.ranked(spark.createDataFrame([(1, "a")], "doc_id long, text string"), item.limit(0)).count() == 0


def plain_phrases(rows, least, longest, best):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {p[i:j] for p in often for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        rows = []
        for p in set(often) - inside:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1)]
    return found


def test_phrases_equal_plain_counts(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 500)
    rows = [(("en", "de", None)[i % 3], t) for i, t in enumerate(odd_texts)]
    found = collocations.collocations(spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(2), least=4, best=300)
    assert sorted(map(tuple, found.collect())) == sorted(plain_phrases(rows, 4, 5, 300))
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_phrase_index_counts_overlapping_phrases():
    index = collocations.PhraseIndex(np.array([0, 1, 1, 1, 2, 0, 1, 1, 0]), 3)
    ids = [0, 1, 1, 1, 2, 0, 1, 1, 0]
    found = {tuple(ids[a:a + size]): n for size, at, counts in index.phrases() for a, n in zip(at.tolist(), counts.tolist())}
    assert found == {(1, 1): 3, (1, 2): 1, (1, 1, 1): 1, (1, 1, 2): 1}


def test_fingerprints_tell_edits_from_other_texts(spark):
    draw = random.Random(2)
    texts = [" ".join(f"t{draw.randrange(3000)}" for _ in range(n)) for n in [400] * 60 + [30] * 60]
    edited = [t[:len(t) * 4 // 5] + " new words at the end" for t in texts]
    rows = [(i, t, e, o, "kept") for i, (t, e, o) in enumerate(zip(texts, edited, [*texts[1:], texts[0]]))] + [(None, None, "", "t1", None), (7, texts[7], texts[7], None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string, fingerprint string")
    terms = fingerprints.lexicon(table)
    found = fingerprints.fingerprints(table, terms, near={"near_edited": ("text", "edited"), "near_other": ("text", "other")}).collect()
    assert set(found[0].asDict()) == {"doc_id", "fingerprint", "near_edited", "near_other"}
    assert np.mean([r.near_edited for r in found[:120]]) > 0.6 and max(r.near_other for r in found[:120]) < 0.4
    assert found[121].fingerprint == found[7].fingerprint and found[121].near_edited == 1
    assert set(found[120].fingerprint) == {"0"} and found[120].near_edited == 1 and found[120].near_other == 0
    assert len(fingerprints.lexicon(table.limit(0))) == 0


def test_lexicon_holds_the_terms_of_the_band(spark):
    table = spark.createDataFrame([("all " + ("some " if i % 20 == 0 else "") + ("few" if i == 3 else ""),) for i in range(100)], "text string")
    kinds = fingerprints.distinct_terms(["all", "some", "few"])[0]
    assert np.isin(kinds, fingerprints.lexicon(table, math.log(10), math.log(50))).tolist() == [hash_ in Words(["some"], byte_kinds(b" \n")).hashes for hash_ in kinds]
