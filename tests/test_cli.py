"""The command line reports success and failure through its exit status."""

from __future__ import annotations

import os
import subprocess
import sys

from table_checks import sf_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO, PYSPARK_SUBMIT_ARGS="--master local[2] pyspark-shell")
    return subprocess.run([sys.executable, "-m", "lexitally", *args], env=env, capture_output=True, text=True,
                          timeout=600)


def test_exit_status(workdir):
    out = os.path.join(workdir, "wc")
    first = _run("word-count", sf_dir("sf0.001"), out)
    assert first.returncode == 0, first.stderr[-2000:]
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    again = _run("word-count", sf_dir("sf0.001"), out)
    assert again.returncode == 1
    assert "word-count failed" in again.stderr
