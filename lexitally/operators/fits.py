"""Model fits and iterations over word-count distributions."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.counting import histogram
from lexitally.operators.running import global_rank
from lexitally.session import checkpoint_dir


def zipf_fit(counts: DataFrame, min_count: int = 5) -> DataFrame:
    """Least-squares fit of ``ln cnt = a - s ln rank`` over non-empty words.

    Words are ranked by falling count, ties by word; every word with
    ``cnt >= min_count`` is a point. Because ranking is by count, those words
    hold exactly ranks 1..n, so they can be ranked among themselves.
    One row: s, a, r2, n_points (s, a, r2 null with fewer than two points).
    """
    words = counts.where((F.col("word") != "") & (F.col("cnt") >= min_count))
    ranked = global_rank(words.select("word", "cnt"), [F.col("cnt").desc(), F.col("word").asc()])
    pts = ranked.select(F.ln("rank").alias("x"), F.ln("cnt").alias("y"))
    # Centred second moments (two passes: means, then deviations) avoid the
    # cancellation of the textbook sum-of-products formula on large inputs.
    means = pts.agg(F.avg("x").alias("mx"), F.avg("y").alias("my"), F.count(F.lit(1)).alias("n"))
    mx, my = means.select("mx").scalar(), means.select("my").scalar()
    moments = pts.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.sum((F.col("x") - mx) * (F.col("x") - mx)).alias("sxx"),
        F.sum((F.col("x") - mx) * (F.col("y") - my)).alias("sxy"),
        F.sum((F.col("y") - my) * (F.col("y") - my)).alias("syy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    enough = (F.col("n_points") >= 2) & (F.col("sxx") > 0)
    return moments.select(
        F.when(enough, -slope).alias("s"),
        F.when(enough, F.col("my") - slope * F.col("mx")).alias("a"),
        F.when(enough, F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))).alias("r2"),
        "n_points",
    )


def iterate_histogram(counts: DataFrame, count_col: str = "cnt") -> DataFrame:
    """Apply frequency-of-frequency until the multiset stops changing.

    C0 is the multiset of ``count_col``; C_i holds, for each distinct value
    of C_(i-1), how many times it occurs. The result has one row per step i
    and distinct value v of C_i: step, value, n (occurrences of v in C_i).
    The loop stops after the first step whose multiset equals the previous
    one. Each step is a small aggregation; only an emptiness check returns to
    the driver, and every step is checkpointed so the plan never deepens.
    """
    checkpoint_dir(counts.sparkSession)
    prev = histogram(counts, count_col, freq_col="value", n_col="n").checkpoint(eager=True)
    steps = []
    for step in count(1):
        cur = histogram(prev, "n", freq_col="value", n_col="n").checkpoint(eager=True)
        steps.append(cur.select(F.lit(step).cast("bigint").alias("step"), "value", "n"))
        same = cur.exceptAll(prev).isEmpty() and prev.exceptAll(cur).isEmpty()
        if same:
            break
        prev = cur
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out.select("step", F.col("value").cast("bigint"), F.col("n").cast("bigint"))
