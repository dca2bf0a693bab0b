"""Credentials inside whole texts: fixed patterns, and strings that don't compress.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Beyond them, any long string near a sensitive word ("secret",
"key", "auth", ...) is a candidate. It is compressed together with the text around
it, with a dictionary of common identifiers at hand; the bytes it adds are its
novelty. Names and paths add few bytes, since the surroundings or the dictionary
predict them, while a random key adds about as many as it has. Candidates with much novelty are reported as ``novel``, and so is every
copy of them in the same text.

Spans count code points from 0, the end exclusive. A null text is empty and has no
spans. Repeated rows are each scanned by themselves, and an empty table gives an empty
result. Only the id and text columns are read.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha256
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.batches import in_parts, texts_in
from lexitally.session import read_table

KINDS = ("assign", "access", "hex", "novel")

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")

#: Words that make a long string nearby worth measuring.
SENSITIVE = (
    *("secret", "token", "pass", "key", "crypt", "auth", "bearer", "credential"),
    *("private", "signature", "session", "cookie", "login", "pwd", "cert"),
)
NEAR_SENSITIVE = re.compile("|".join(SENSITIVE), re.ASCII | re.IGNORECASE)
#: Runs that may be keys: "=" only pads their end, as it also stands between name and value.
LONG_STRING = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{14,}={0,2}")
SHORTEST = 16
NAME_CHARACTERS = ascii_letters + digits + "_-"
NAME_REST = re.compile("[A-Za-z0-9_-]*")

#: What strings in code and configuration are usually made of.
IDENTIFIERS = """
Authorization: Basic Bearer Content-Type: application/json Accept: text/html User-Agent: Mozilla
https://www.example.com/api/v1/users?session_id=&redirect_uri=&client_id=&response_type=code
private_key public_key certificate BEGIN RSA PRIVATE KEY END CERTIFICATE ssh-rsa signature session_cookie
get_credentials set_credentials login_required authenticate authorization_header authenticated_user
import return function const static public class string value default config settings environment
username database connection localhost password_hash verify_signature create_session session_timeout
/usr/local/lib/python3/site-packages/dist-packages /usr/share/doc /usr/bin/env /etc/nginx/conf.d /var/log/messages
/home/user/projects/src/main/java/resources/templates/index.html /opt/application/current/releases/node_modules
/tmp/cache/build/output/target/classes C:/Program-Files/Common-Files/Windows/System32 docs/images/assets/scripts/styles
github.com/example/repository/blob/master/README.md issues/pull/commit/branch release-candidate version-1.0.0-SNAPSHOT
getUserById setDefaultValue isEnabled hasPermission createInstance updateConfiguration deleteOrganization findElement
CurrentUserSettingsProvider RequestHandlerFactory ResponseController ServiceManager ExceptionListener TestCaseBuilder
max_connections timeout_seconds file_name_prefix total_count start_date end_time created_at updated_by parent_id
international information documentation development administration transaction communication implementation ability
2019-01-01T00:00:00 2024-12-31 monday january
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class NoveltyScan:
    """Strings near sensitive words that their surroundings do not predict.

    ``reach`` is how far, in characters, a candidate may stand before or behind a name
    that holds a sensitive word, or another novel string, so that lists of keys are
    found whole. ``around`` is how much text on each side predicts it. A candidate is
    novel when it adds at least ``threshold`` compressed bytes per character.
    """

    def __init__(self, identifiers: str = IDENTIFIERS, reach: int = 40, around: int = 200, threshold: float = 0.7):
        known = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.zstd = zstandard.ZstdCompressor(level=19, dict_data=known, write_checksum=False, write_content_size=False)
        self.reach, self.around, self.threshold = reach, around, threshold

    def novelty(self, text: str, start: int, end: int) -> float:
        """Compressed bytes that ``text[start:end]`` adds to its surroundings, per character.

        Copies of the string are no surroundings: a key written twice is still a key.
        """
        value, size = text[start:end], end - start
        first, last = max(0, start - self.around), end + self.around
        # Nor are parts of a copy that the edges would cut.
        cut = text.rfind(value, max(0, first - size + 1), min(start, first + size - 1))
        first = cut + size if cut >= 0 else first
        cut = text.find(value, max(end, last - size + 1), last + size - 1)
        last = cut if cut >= 0 else last
        rest = (text[end:last].replace(value, "") + text[first:start].replace(value, "")).encode()
        added = len(self.zstd.compress(rest + value.encode())) - len(self.zstd.compress(rest))
        return added / size

    def is_novel(self, text: str, start: int, end: int) -> bool:
        value = text[start:end]
        letters, numbers = (any(map(kind, value)) for kind in (str.isalpha, str.isdigit))
        # Digits alone are numbers, which hardly compress either. Without digits, words joined by
        # "_" or "-" are a name, and so is what holds a sensitive word.
        named = NEAR_SENSITIVE.search(value) or re.search("[_-]", value.strip("_-="))
        possible = letters and (numbers or not named)
        return possible and end - start >= SHORTEST and self.novelty(text, start, end) >= self.threshold

    def novel_parts(self, text: str, start: int, end: int) -> list[tuple[int, int]]:
        """Novel parts of a string before, between and behind the sensitive words in it."""
        edges = [start, *(edge for word in NEAR_SENSITIVE.finditer(text, start, end) for edge in word.span()), end]
        return [part for part in zip(edges[::2], edges[1::2]) if self.is_novel(text, *part)]

    def __call__(self, text: str) -> list[Span]:
        names = sensitive_names(text)
        starts, ends = [start for start, _ in names], [end for _, end in names]
        strings = [s.span() for s in LONG_STRING.finditer(text)] if names else []
        found: dict[int, list[tuple[int, int]]] = {}
        for k, (start, end) in enumerate(strings):
            near = bisect_right(starts, end + self.reach) - bisect_left(ends, start - self.reach)
            own = bisect_left(starts, end) - bisect_right(ends, start)
            # A name is not its own surroundings, but a key may be joined to it.
            if near > own and self.is_novel(text, start, end):
                found[k] = [(start, end)]
            elif own:
                found[k] = self.novel_parts(text, start, end)
        # Strings next to a novel one are measured too, first those behind it, then those before.
        for step, order in ((1, range(1, len(strings))), (-1, range(len(strings) - 2, -1, -1))):
            for k in order:
                (_, left), (right, _) = sorted([strings[k - step], strings[k]])
                if found.get(k - step) and not found.get(k) and right - left <= self.reach and self.is_novel(text, *strings[k]):
                    found[k] = [strings[k]]
        spans = {at for parts in found.values() for at in parts}
        rest = [string for k, string in enumerate(strings) if not found.get(k)]
        return [Span("novel", *at) for at in sorted(spans | copies(text, {text[slice(*at)] for at in spans}, rest))]


def copies(text: str, values: set[str], strings: list[tuple[int, int]]) -> set[tuple[int, int]]:
    """Where ``strings`` of the text repeat one of ``values``, whole or as a part."""
    sizes: dict[str, set[int]] = {}
    for value in values:
        sizes.setdefault(value[:SHORTEST], set()).add(len(value))
    spans = set()
    for start, end in strings if values else []:
        while start <= end - SHORTEST:
            fitting = sizes.get(text[start : start + SHORTEST], ())
            size = max((n for n in fitting if text[start : start + n] in values), default=0)
            if size:
                spans.add((start, start + size))
            start += size or 1
    return spans


def sensitive_names(text: str) -> list[tuple[int, int]]:
    """Start and end of every whole name that holds a sensitive word."""
    names, end = [], 0
    for word in NEAR_SENSITIVE.finditer(text):
        if word.start() >= end:
            start = end + len(text[end : word.start()].rstrip(NAME_CHARACTERS))
            end = NAME_REST.match(text, word.end()).end()
            names.append((start, end))
    return names


def pattern_spans(text: str) -> list[Span]:
    """Matches of the three patterns, in order of start, then kind."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        # A match with a short value is dropped, and what it covers is not searched again.
        spans += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_secrets(text: str, scan: NoveltyScan) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and all spans. A string that a pattern has found is not
    reported again as novel."""
    base = pattern_spans(text)
    lowered = text.lower()
    if not any(word in lowered for word in SENSITIVE):
        return base, base
    novel = [s for s in scan(text) if not any(b.start < s.end and s.start < b.end for b in base)]
    return base, in_order(base + novel)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, base, spans): arrays of (kind, start, end), from the patterns alone and all."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    kind = pa.struct([("base", spans), ("spans", spans)])

    @F.arrow_udf("base array<struct<kind string, start int, end int>>, spans array<struct<kind string, start int, end int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        novelty = NoveltyScan()
        for texts in batches:
            found = (find_secrets(text or "", novelty) for text in texts_in(texts))
            yield from in_parts(({k: [s._asdict() for s in x] for k, x in zip(("base", "spans"), both)} for both in found), kind)

    return docs.select(id_col, scan(text_col).alias("found")).select(id_col, "found.*")


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mark``; other text stays as it is."""

    @F.arrow_udf("string")
    def replaced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        novelty = NoveltyScan()
        for texts in batches:
            yield from redacted(texts, novelty, mark)

    return docs.withColumn(text_col, replaced(text_col))


def redacted(texts: pa.Array, scan: NoveltyScan, mark: str) -> Iterator[pa.Array]:
    """The texts of a batch with ``mark`` for every found span, a few texts at a time."""
    return in_parts((text and without_spans(text, find_secrets(text, scan)[1], mark) for text in texts_in(texts)), pa.string())


def without_spans(text: str, spans: list[Span], mark: str) -> str:
    """``text`` with ``mark`` in place of each span; overlapping spans get one mark."""
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += [text[end : span.start], mark]
        end = max(end, span.end)
    return "".join([*parts, text[end:]])


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and places of secrets in every document, with a digest of the pattern matches."""

    names = ("n_assign", "n_access", "n_hex", "base_sha256", "spans")
    kind = pa.struct(list(zip(names, [pa.int64()] * 3 + [pa.string()] * 2)))

    def digest_of(text: str | None, novelty: NoveltyScan) -> dict:
        base, spans = find_secrets(text or "", novelty)
        kinds = [s.kind for s in base]
        listed, every = (",".join(f"{s.kind}:{s.start}:{s.end}" for s in x) for x in (base, spans))
        return dict(zip(names, (*map(kinds.count, KINDS[:3]), sha256(listed.encode()).hexdigest(), every)))

    @F.arrow_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        novelty = NoveltyScan()
        for texts in batches:
            yield from in_parts((digest_of(text, novelty) for text in texts_in(texts)), kind)

    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", digest("text").alias("found")).select("doc_id", "found.*")
