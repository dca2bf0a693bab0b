"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from lexitally.llm import spelling

LETTERS = "[A-Za-zÀ-ÿ]+"


def counted(rows, slip_every=None):
    """Words of (doc_id, text) rows, the plain way."""
    n = Counter()
    for doc_id, text in rows:
        for run in re.findall(LETTERS, text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in run)
            draw = zlib.crc32(f"{doc_id}:{word}".encode())
            if slip_every and draw % slip_every == 0:
                word = word[: draw % len(word)] + word[draw % len(word) + 1 :]
            n[word] += 1
    return {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def variants(n):
    form, found = {}, []
    for word in n:
        near = [other for other in n if is_near(word, other)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        form[word] = (best if best and n[best] >= 5 * n[word] else None, len(near))
    for word in n:
        root = word
        while form[root][0]:
            root = form[root][0]
        found.append((word, form[word][0], root, n[word], form[word][1], n.get(form[word][0])))
    return sorted(found)


def made_up_words(seed, size):
    rnd = random.Random(seed)
    parts = ["an", "th", "er", "on", "ing", "é", "aa", "ti", "b", "ÿ", "×"]
    words = {"".join(rnd.choice(parts) for _ in range(rnd.randint(3, 5))) for _ in range(size)}
    return {w: int(5 * 1.6 ** rnd.randint(0, 14)) for w in words if len(w) >= 6}


def test_variants_equal_all_pairs(spark):
    n = made_up_words(1, 700) | {"letters": 5, "leters": 30, "etters": 200, "z" * 3000: 6, "z" * 2999: 90, "ettersy": 2000}
    words = spark.createDataFrame(list(n.items()), "word string, n long")
    want = variants(n)
    assert any(root != form for _, form, root, *_ in want if form)
    for shard in (spelling.SHARD, 40):
        assert sorted(tuple(r) for r in spelling.spelling_variants(words, shard).collect()) == want


def test_words_of_texts(spark):
    rows = [(k, "The Straßen-Bahn straßen; ÀÉÎÕÜß àéîõüß letters Letters LETTERS le٣tters naïveté") for k in range(40)]
    rows += [(7, "letters " * 300), (7, "letters " * 300), (None, "letters"), (50, None), (51, ""), (52, "word×word÷ a" * 10)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    assert dict(spelling.word_counts(docs).collect()) == counted(rows)
    with_ids = [r for r in rows if r[0] is not None]
    got = dict(spelling.word_counts(docs.where("doc_id is not null"), slip_every=3).collect())
    assert got == counted(with_ids, 3)


def test_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.word_counts(docs)).collect() == []
