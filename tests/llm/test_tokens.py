"""Token counts and encodings against the libraries that define them."""

import os
import random
import string
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexitally.llm import bpe, token_counts

# Invented texts with blanks, odd characters, names of special tokens and repeats.
ODD_TEXTS = [
    None,
    "",
    " ",
    "  two  blanks ",
    "▁▁ a\n\n\tb\r\n",
    "Straße ΑΣ İ é é 中文😀",
    "<|endoftext|>it's<|startoftext|> we'll",
    "x\x00y\x1cz\x85w <s> </s> <0x41>",
    "aaaaaaa aaa aa",
    "ab" * 20_000,
    "word " * 3_000,
]


def random_texts(n: int) -> list[str]:
    rnd = random.Random(4)
    letters = "abcdeththin  ▁\n\té’ñ中😀'!?09Σ"
    return ["".join(rnd.choices(letters, k=rnd.randint(0, 80))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD_TEXTS, *random_texts(300), "twice the same", "twice the same"]
    rows = [(k if k else None, text, "clash", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")


def unspaced_texts() -> list[str]:
    """Long texts without blanks, as in Chinese, addresses or encoded data."""
    rnd = random.Random(8)
    words = "the quick brown fox jumps over lazy dogs while seven wizards make toxic brew 的一是不了人我在有他".split()
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "ACGT", "的一是不了人我在有他这中大来上国個到", string.printable[:62] + "+/é"]
    return ["".join(rnd.choices(a, k=20_000)) for a in alphabets] + ["".join(rnd.choices(words, k=4_000))]


def test_long_texts_without_blanks_fall_apart():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, merges = SentencePieceProcessor(model_file=path), token_counts.PieceMerges(path)
    for text in unspaced_texts():
        chunks = merges.chunks(text)
        assert "".join(chunks) == " " + text
        assert merges.count(chunks).sum() == len(library.encode(text))
    assert max(map(len, merges.chunks(unspaced_texts()[0]))) < 500


def test_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    want = {r.doc_id: (len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in docs.collect()}
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, path).collect()}
    assert got == want


def test_encoding_and_decoding_equal_the_library(docs):
    library = Tokenizer.from_file(bpe.default_model())
    want = {}
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id] = ids, library.decode(ids, skip_special_tokens=False)
    encoded = bpe.encode(docs, bpe.default_model())
    assert {r.doc_id: r.ids for r in encoded.collect()} == {key: ids for key, (ids, _) in want.items()}
    decoded = bpe.decode(encoded, bpe.default_model())
    assert {r.doc_id: r.text for r in decoded.collect()} == {key: text for key, (_, text) in want.items()}
    digests = {r.doc_id: r for r in bpe.encoding_digests(docs, bpe.default_model()).collect()}
    for key, (ids, text) in want.items():
        assert digests[key].n_tokens == len(ids)
        assert digests[key].ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[key].decoded_sha256 == sha256(text.encode()).hexdigest()


def test_encoder_forgets_chunks_that_do_not_return(monkeypatch):
    monkeypatch.setattr(bpe, "RUN", 100)
    encoder = bpe.TextEncoder(bpe.WordMerges(bpe.default_model()))
    texts = [" ".join(["the", *(f"word{n}x{k}" for k in range(20))]) for n in range(30)]
    assert len(list(encoder(texts))) == 30
    assert set(encoder.ids) == set(texts[-1].split())


def test_empty_table(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert token_counts.token_counts(docs.limit(0), path).count() == 0
    assert bpe.encode(docs.limit(0), bpe.default_model()).count() == 0
