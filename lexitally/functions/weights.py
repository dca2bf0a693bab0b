"""Reproducible signed pseudo-random token weights.

The original job paired each token with ``Random(895).nextLong() % 10``, so a
weight depended on how many tokens its JVM had seen before. Here the draw is a
pure function of the token's position, which keeps the distribution (0 with
probability 1/10, each of -9..-1 and 1..9 with 1/20) and makes the result
independent of partitioning, retries and row order:

    weight = (int(first 15 hex digits of md5('<seed>:<id>:<line_no>:<pos>')) - 2^59) % 10

with ``%`` keeping the sign of the dividend, as Java and Spark's ``%`` do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed of the weight draw in the original job.
DEFAULT_SEED = 895
# 2^59: centres the 60-bit draw on zero so that weights are signed.
_HALF_RANGE = 576460752303423488


def position_weight(
    doc_id: str | Column, line_no: str | Column, pos: str | Column, seed: int = DEFAULT_SEED
) -> Column:
    """Weight in -9..9 of the token at (doc_id, line_no, pos)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), doc_id, line_no, pos))
    draw = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return ((draw - F.lit(_HALF_RANGE)) % F.lit(10)).cast("bigint")
