"""File keywords and common phrases against plain Python over the same lines."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from lexitally.plans import corpus, keywords
from table_checks import sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_file_keywords(spark, sf):
    counts = [r for r in corpus.word_counts_per_file(spark, sf_dir(sf)).collect() if r.word]
    df = Counter(r.word for r in counts)
    files = len({r.file_id for r in counts})
    words = defaultdict(list)
    for r in counts:
        if df[r.word] < files:
            words[r.file_id].append((-round(r.cnt * math.log(files / df[r.word]), 6), r.word.encode(), r.cnt, df[r.word]))
    want = {(f, k + 1, w, tf, n) for f, ws in words.items() for k, (_, w, tf, n) in enumerate(sorted(ws)[:10])}
    got = keywords.file_keywords(spark, sf_dir(sf)).collect()
    assert {(r.file_id, r["rank"], r.word.encode(), r.tf, r.df) for r in got} == want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_common_phrases(spark, sf):
    lines = defaultdict(dict)
    for r in corpus.corpus_tokens(spark, sf_dir(sf)).collect():
        lines[r.line_id][r.pos] = r.token.lower()
    pairs = Counter(
        (words[p], words[p + 1]) for words in lines.values() for p in words if words[p] and words.get(p + 1)
    )
    total, first, second = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    scored = []
    for (x, y), n in pairs.items():
        a, b = first[x], second[y]
        if n * total > a * b:
            cells = [
                (n, a * b),
                (a - n, a * (total - b)),
                (b - n, (total - a) * b),
                (total - a - b + n, (total - a) * (total - b)),
            ]
            scored.append((-round(2 * sum(o * math.log(o * total / e) for o, e in cells if o), 3), x.encode(), y.encode(), n))
    got = keywords.common_phrases(spark, sf_dir(sf)).collect()
    want = sorted(scored)[:100]
    assert [(r["first"].encode(), r.second.encode(), r.cnt) for r in sorted(got, key=lambda r: r["rank"])] == [w[1:] for w in want]
    assert all(abs(r.score + w[0]) < 0.01 for r, w in zip(sorted(got, key=lambda r: r["rank"]), want))
