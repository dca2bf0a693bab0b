"""Phrase mining against plain counting of all phrases, and counting filters."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lexitally.llm import collocations, quotient_filter


def plain_phrases(rows, listed=2000):
    """The whole report by counting every phrase of (lang, text) rows."""
    n, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        counts = n.setdefault(lang, Counter())
        lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts.update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    report = []
    for lang, counts in n.items():
        frequent = {p: a for p, a in counts.items() if a >= 30 and len(p) > 1}
        best = []
        for p, a in frequent.items():
            inside = any(
                len(q) > len(p) and 100 * b >= 80 * a and any(q[k : k + len(p)] == p for k in range(len(q) - len(p) + 1))
                for q, b in frequent.items()
            )
            if not inside:
                cuts = [(2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                best.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:listed], 1):
            report.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(report)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with fixed phrases, repeated words and odd characters."""
    rnd = random.Random(4)
    words = ["the", "The", "a", "état", "naïve", "x-y", "(b)", "日本", "q r", "of", "ha"]
    fixed = ["new york city hall", "ha ha ha ha ha", "in spite of", "Ad hoc", "one  two\tthree"]
    made = []
    for _ in range(2500):
        parts = [rnd.choice(words) if rnd.random() < 0.75 else rnd.choice(fixed) for _ in range(rnd.randint(0, 40))]
        text = "".join(p + rnd.choice([" ", " ", " ", "\t", ", ", ".", "\n", "\x0b"]) for p in parts)
        made.append((rnd.choice(["en", "fr", None, "und"]), text))
    return [*made, ("en", None), ("en", ""), ("de", None), (None, " . "), ("en", "long word " * 3000), ("de", "y" * 50_000)]


def test_phrases_equal_plain_counts(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, word string")
    got = sorted(tuple(r) for r in collocations.collocations(docs).collect())
    want = plain_phrases(rows)
    assert len(want) > 100 and got == want
    # Many small shards give the same.
    monkeypatch.setattr(collocations, "SHARD", 100)
    assert sorted(tuple(r) for r in collocations.collocations(docs, listed=7).collect()) == plain_phrases(rows, 7)
    # So do phrases of words without numbers.
    monkeypatch.setattr(collocations, "NUMBERED", 3)
    assert sorted(tuple(r) for r in collocations.collocations(docs, listed=7).collect()) == plain_phrases(rows, 7)


def test_filters_handed_on_early(rows, monkeypatch):
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(rows), "text": [text for _, text in rows]})
    everything = np.full(1 << 13, 255, dtype=np.uint8)
    tally = collocations.phrase_filters(2, collocations.Lexicon(None), everything, 3)

    def counted():
        found, filters = Counter(), 0
        for part in tally(iter([batch])):
            for shard, data in zip(part["shard"].to_pylist(), part["filter"].to_pylist()):
                keys, counts = quotient_filter.PhraseKeys(2, 64).unpack(data, shard, 3)
                found.update(dict(zip(map(tuple, keys.T.tolist()), counts.tolist())))
                filters += 1
        return found, filters

    whole, few = counted()
    monkeypatch.setattr(collocations, "RUN", 3_000)
    monkeypatch.setattr(collocations, "FILTER", 100)
    parts, many = counted()
    assert parts == whole and many > few


def test_scores_beyond_64_bits(spark):
    big = 9 * 10**18
    counts = spark.createDataFrame([([1], big), ([2], big), ([1, 2], big - 1)], "phrase array<long>, n long")
    row = collocations.scored_phrases(counts).first()
    assert (row.a, row.score) == (big - 1, 2000000 * (big - 1) // (2 * big))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).collect() == []


@pytest.mark.parametrize("words", [1, 2, 3, 4])
@pytest.mark.parametrize("id_bits", [3, 17, 22, 33, 64])
@pytest.mark.parametrize("shard_bits", [0, 3])
def test_filters_keep_all(words, id_bits, shard_bits):
    rnd = np.random.default_rng(9)
    ids = rnd.integers(0, 7, size=(words, 3000), dtype=np.uint64) * np.uint64(((1 << id_bits) - 1) // 7)
    layout = quotient_filter.PhraseKeys(words, id_bits)
    keys, counts = quotient_filter.added_up(layout.of(ids), np.ones(3000, dtype=np.int64))
    shards = (keys[0] >> np.uint64(63 - shard_bits) >> np.uint64(1)).astype(int)
    found = Counter()
    for shard in set(shards.tolist()):
        here = shards == shard
        packed = layout.pack(keys[:, here], 500 * counts[here], shard_bits)
        back, n = layout.unpack(packed, shard, shard_bits)
        found.update(dict(zip(map(tuple, layout.ids(back).T.tolist()), n.tolist())))
    assert found == {run: 500 * n for run, n in Counter(map(tuple, ids.T.tolist())).items()}


def test_equal_first_numbers_are_told_apart():
    keys = np.array([[5, 5, 5, 5], [1, 2, 1, 2]], dtype=np.uint64)
    keys, counts = quotient_filter.added_up(keys, np.array([1, 10, 100, 1000]))
    assert keys.tolist() == [[5, 5], [1, 2]] and counts.tolist() == [101, 1010]
