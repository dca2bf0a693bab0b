"""Working through a column of texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa


def texts_in(column: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow column, each made when it is asked for: a batch can hold
    ten thousand texts, and a second copy of all of them would double a task's memory."""
    return (text.as_py() for text in column)


def in_parts(values: Iterable, kind: pa.DataType, size: int = 256) -> Iterator[pa.Array]:
    """``values`` as Arrow arrays of a few each, so that a task needn't hold the results of a whole batch."""
    values = iter(values)
    while some := list(islice(values, size)):
        yield pa.array(some, kind)


def runs_of_texts(texts: Iterable[str | None], max_chars: int = 4_000_000) -> Iterator[list[str]]:
    """Consecutive texts (null as empty), cut so that a run holds about ``max_chars``.

    A longer text makes a run of its own: texts are never split.
    """
    run: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if run and size + len(text) > max_chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run
