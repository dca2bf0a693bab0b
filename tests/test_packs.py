"""Packed text files against the plain bytes of the files."""

from __future__ import annotations

import re
from pathlib import Path

from lexitally.functions import is_hidden_path
from lexitally.plans import packs, wordfreq
from lexitally.session import read_table
from lexitally.sources.textfiles import read_lines
from table_checks import sf_dir


def clean(content: bytes) -> bytes:
    text = re.sub(rb"\r\n?", b"\n", content.removeprefix(b"\xef\xbb\xbf"))
    return text if not text or text.endswith(b"\n") else text + b"\n"


def packed(files: list[tuple], size: int) -> tuple[dict, dict]:
    """raw_id -> (pack_no, offset, bytes), and the packs' bytes."""
    index, contents, start = {}, {}, 0
    for _, raw_id, content in sorted((p.encode(), i, c) for i, p, c in files):
        data, no = clean(content), start // size
        index[raw_id] = (no, len(contents.setdefault(no, b"")), len(data))
        contents[no] += data
        start += len(data)
    return index, {no: data for no, data in contents.items() if data}


def check(files, folder: str, size: int, visible: list[tuple]) -> None:
    packs.write_packs(files, folder, size)
    index, contents = packed(visible, size)
    stored = files.sparkSession.read.parquet(f"{folder}/index").collect()
    assert {r.raw_id: (r.pack_no, r.byte_offset, r.n_bytes) for r in stored} == index
    found = {int(p.parent.name.split("=")[1]): p.read_bytes() for p in Path(folder, "packs").glob("*/part-*")}
    assert found == contents


def test_bytes_of_packs(spark, workdir):
    mark = b"\xef\xbb\xbf"
    contents = [b"", mark, mark + mark + b"x", b"a\r\n\r\nb\rc\n\r", b"\r", b"caf\xe9 \xff\xfe", b"\x00z\n", "é ".encode(), b"y" * 50]
    rows = [(k, f"/in/{chr(105 - k)} {k}.txt", c) for k, c in enumerate(contents)]
    hidden = [(90, "/in/_tmp/a", b"no"), (91, "/in/.b", b"no"), (92, "/in/c", None)]
    check(spark.createDataFrame(rows + hidden, "raw_id long, path string, content binary"), workdir, 10, rows)


def test_packs_of_stored_files(spark, workdir):
    files = read_table(spark, sf_dir("sf0.01"), "raw_files")
    visible = files.where(~is_hidden_path("path")).select("raw_id", "path", "content")
    check(files, workdir, 20_000, [(r.raw_id, r.path, bytes(r.content)) for r in visible.collect()])
    # Each file's words, counted one by one.
    lines = [(line.decode("utf-8", "replace"),) for r in visible.collect() for line in clean(bytes(r.content)).split(b"\n")[:-1]]
    want = wordfreq.word_counts(spark.createDataFrame(lines, "line string"))
    assert sorted(wordfreq.word_counts(read_lines(spark, f"{workdir}/packs")).collect()) == sorted(want.collect())
