"""What the folders of a run log should hold, computed again, and how they differ from it.

A run log names many output folders, and each run counts the files below its own input
folder. Inputs overlap: one run reads ``/corpus``, another ``/corpus/news``. Here the
corpus is read and tokenized once for all runs. Every file belongs to its innermost input
folder, words are counted for each of these, and an input's counts are the sums over the
innermost folders below it. Runs with the same job and input share one result.

File paths meet input folders by equality: a path is turned into the list of its parent
folders, so no path is compared with every input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import fold_upper, is_hidden_path
from lexitally.operators.running import default_buckets
from lexitally.operators.sized import broadcast_if_small
from lexitally.plans import wordfreq
from lexitally.session import checkpoint_dir, work_path
from lexitally.sources.corpus import load_corpus, visible_lines
from lexitally.sources.pairs import latest_runs, load_pairs, parse_records

#: Lines of a pack, folders that share a shuffled pack, and bytes of text a task writes (all about).
PACK, FOLDERS, TASK_BYTES = 2_048, 16, 64 << 20

WORD_COUNT, HISTOGRAM, RUNNING_COUNT, INTEGER_HISTOGRAM = "wordfreq", "wordfreq-hist", "upper-chain", "upper-chain-hist"


def parent_folders(path: str) -> Column:
    """Every folder above a path: /a, /a/b and the empty root for /a/b/c."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/")
    )


def _above(paths: DataFrame, path: str, inputs: DataFrame) -> DataFrame:
    """``paths`` once for each of ``inputs`` (input_path) above them."""
    below = paths.where(F.instr(path, "/") > 0).withColumn("input_path", F.explode(parent_folders(path)))
    return below.join(inputs, "input_path")


def input_word_counts(corpus_files: DataFrame, text_lines: DataFrame, inputs: DataFrame) -> DataFrame:
    """(input_path, word, cnt): lower-cased words of the visible files below each input folder."""
    inputs = inputs.select("input_path").distinct()
    innermost = (
        _above(corpus_files.select("file_id", "path"), "path", inputs)
        .groupBy("file_id")
        .agg(F.max_by("input_path", F.length("input_path")).alias("folder"))
    )
    files = corpus_files.join(innermost, "file_id")
    counts = wordfreq.word_counts(visible_lines(files, text_lines, ["folder"]), ["folder"])
    # An input is also the innermost folder of what lies directly in it.
    folders = inputs.select(F.col("input_path").alias("folder"))
    reached = _above(folders, "folder", inputs).unionByName(folders.withColumn("input_path", F.col("folder")))
    return counts.join(reached, "folder").groupBy("input_path", "word").agg(F.sum("cnt").alias("cnt"))


def job_results(corpus_files: DataFrame, text_lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """(job_name, input_path, number, key, value) of every different job in ``jobs``.

    ``number`` is the key of results keyed by number, and null for words. Unknown jobs
    and inputs without tokens have no rows.
    """
    known = [WORD_COUNT, HISTOGRAM, RUNNING_COUNT, INTEGER_HISTOGRAM]
    jobs = jobs.select("job_name", "input_path").where(F.col("job_name").isin(known)).distinct()
    checkpoint_dir(jobs.sparkSession)
    counts = input_word_counts(corpus_files, text_lines, jobs).checkpoint()
    group = ["input_path"]

    def counts_for(*names: str) -> DataFrame:
        return counts.join(jobs.where(F.col("job_name").isin(*names)).select(*group).distinct(), group, "left_semi")

    def keyed(rows: DataFrame, job: str, key: str, value: str) -> DataFrame:
        number = F.lit(None).cast("bigint") if key == "word" else F.col(key)
        wanted = rows.join(jobs.where(F.col("job_name") == job), group)
        pair = [F.col(key).cast("string").alias("key"), F.col(value).alias("value")]
        return wanted.select("job_name", *group, number.alias("number"), *pair)

    upper = counts_for(RUNNING_COUNT, INTEGER_HISTOGRAM).withColumn("word", fold_upper("word"))
    running = wordfreq.running_word_counts(upper, group)
    results = [
        keyed(counts, WORD_COUNT, "word", "cnt"),
        keyed(wordfreq.word_histogram(counts_for(HISTOGRAM), group), HISTOGRAM, "freq", "n_words"),
        keyed(running, RUNNING_COUNT, "word", "running_cnt"),
        keyed(wordfreq.integer_running_histogram(running, group), INTEGER_HISTOGRAM, "num", "running_n"),
    ]
    rows = results[0]
    for more in results[1:]:
        rows = rows.unionByName(more)
    return rows


def packed_lines(results: DataFrame) -> DataFrame:
    """(job_name, input_path, pack, text): key<TAB>value lines of each result, up to
    ``PACK`` of them in one text, with pack numbers that follow the order of the keys."""
    job = ["job_name", "input_path"]
    order = [*job, "number", "key"]
    # The numbers rise within a task and from task to task.
    numbered = results.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    pairs = F.array_sort(F.collect_list(F.struct("number", "key", "value")))
    lines = F.transform(pairs, lambda p: F.concat_ws("\t", p["key"], p["value"].cast("string")))
    packs = numbered.groupBy(*job, F.floor(F.col("row") / PACK).alias("pack"))
    return packs.agg(F.array_join(lines, "\n").alias("text"))


def folder_texts(packs: DataFrame, folders: DataFrame) -> DataFrame:
    """(output_path, value): the packs of each folder's job, in order.

    ``folders`` has output_path, job_name and input_path. A pack is shuffled once for up to
    ``FOLDERS`` folders and repeated after that, in tasks that get about ``TASK_BYTES`` of text.
    """
    job = ["job_name", "input_path"]
    counts = folders.groupBy(job).agg(F.count(F.lit(1)).alias("folders"))
    shares = counts.select(*job, "folders", F.ceil(F.col("folders") / FOLDERS).alias("shares"))
    wanted = packs.join(broadcast_if_small(shares), job)
    size = wanted.agg(F.sum(F.octet_length("text") * F.col("folders"))).first()[0] or 0
    tasks = max(default_buckets(packs), -(-size // TASK_BYTES))
    share = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))
    dealt = wanted.select(*job, share.alias("share"), "pack", "text").repartitionByRange(tasks, *job, "share", "pack")
    placed = folders.join(shares, job).withColumn("share", F.pmod(F.xxhash64("output_path"), "shares"))
    placed = broadcast_if_small(placed.select("output_path", *job, "share"))
    rows = dealt.join(placed, [*job, "share"]).sortWithinPartitions("output_path", "pack")
    return rows.select("output_path", F.col("text").alias("value"))


def rebuild_job_outputs(
    spark: SparkSession, base_dir: str, output_root: str | None = None, compression: str = "gzip"
) -> DataFrame:
    """output_path, key, value: what every output folder of the run log should hold.

    The job of each folder's latest run is done again, whatever became of that run. The
    result is stored below ``output_root``, with one folder for each output folder, named
    ``output_path=<its path>``. It holds key<TAB>value lines in order of their key, as text
    files with that ``compression`` ("none" for plain ones). What ``output_root`` held before
    is replaced.
    """
    root = output_root or work_path(spark, "rebuilt-outputs")
    _, job_runs = load_pairs(spark, base_dir)
    latest = latest_runs(job_runs).select("output_path", "run.job_name", "run.input_path")
    results = job_results(*load_corpus(spark, base_dir), latest)
    lines = folder_texts(packed_lines(results).checkpoint(), latest)
    lines.write.mode("overwrite").partitionBy("output_path").option("compression", compression).text(root)
    stored = spark.read.schema("value string, output_path string").text(root)
    pair = F.split("value", "\t")
    return stored.select("output_path", pair[0].alias("key"), pair[1].cast("bigint").alias("value"))


def missing_keys(fresh: DataFrame, found: DataFrame, runs: DataFrame) -> DataFrame:
    """(output_path, run_id, key, value, status) of the fresh keys that a run has not stored.

    ``found`` holds the fresh keys that each run has. A key is compared with all runs of its
    job at once and repeated only when it is written, so no task has to sort the repeats.
    """
    job = ["job_name", "input_path"]
    having = found.groupBy(*job, "key").agg(F.collect_set("run_id").alias("having"))
    keys = fresh.join(having, [*job, "key"], "left").repartitionByRange(default_buckets(fresh), *job, "key")
    runs_of_job = broadcast_if_small(runs.groupBy(job).agg(F.collect_list("run_id").alias("runs")))
    none = F.array().cast("array<bigint>")
    lacking = F.array_except("runs", F.coalesce("having", none))
    rows = keys.join(runs_of_job, job).select("key", "value", F.explode(lacking).alias("run_id"))
    return rows.join(broadcast_if_small(runs.select("run_id", "output_path")), "run_id").withColumn("status", F.lit("missing"))


def audit_job_outputs(spark: SparkSession, base_dir: str, differences_dir: str | None = None) -> DataFrame:
    """How the stored output of each folder's latest successful run compares with a fresh one.

    One row per output folder: its run and job, and the number of keys that are equal, have
    another value, are missing or are too many, and of stored lines that are not valid. The
    keys that differ go to the parquet table ``differences_dir``, with both values.
    """
    target = differences_dir or work_path(spark, "output-differences")
    pair_files, job_runs = load_pairs(spark, base_dir)
    runs = latest_runs(job_runs, F.col("state") == "SUCCEEDED").where("run is not null")
    runs = runs.select("output_path", "run.run_id", "run.job_name", "run.input_path")
    stored = parse_records(pair_files.where(~is_hidden_path("part_file")).join(runs.select("run_id"), "run_id"))
    invalid = stored.where("cnt is null").groupBy("run_id").agg(F.count(F.lit(1)).alias("n_invalid"))
    stored = stored.where("cnt is not null").groupBy("run_id", "key").agg(F.min("cnt").alias("least"), F.max("cnt").alias("most"))
    job = ["job_name", "input_path"]
    fresh = job_results(*load_corpus(spark, base_dir), runs).select(*job, "key", "value").checkpoint()
    status = (
        F.when(F.col("value").isNull(), "extra")
        .when((F.col("least") == F.col("value")) & (F.col("most") == F.col("value")), "equal")
        .otherwise("wrong")
    )
    compared = stored.join(runs, "run_id").join(fresh, [*job, "key"], "left").withColumn("status", status).checkpoint()
    missing = missing_keys(fresh, compared.where("value is not null"), runs)
    differences = compared.where("status != 'equal'").unionByName(missing, allowMissingColumns=True)
    differences.select(
        "output_path",
        "run_id",
        "key",
        "status",
        F.col("value").alias("fresh_value"),
        F.col("least").alias("least_stored_value"),
        F.col("most").alias("greatest_stored_value"),
    ).write.mode("overwrite").parquet(target)
    kinds = ["equal", "wrong", "extra"]
    counted = compared.groupBy("run_id").agg(*[F.count_if(F.col("status") == k).alias(f"n_{k}") for k in kinds])
    sizes = fresh.groupBy(job).agg(F.count(F.lit(1)).alias("n_fresh"))
    joined = runs.join(sizes, job, "left").join(counted, "run_id", "left").join(invalid, "run_id", "left")
    joined = joined.na.fill(0, ["n_fresh", *[f"n_{k}" for k in kinds], "n_invalid"])
    # A fresh key is equal, wrong or missing.
    joined = joined.withColumn("n_missing", F.col("n_fresh") - F.col("n_equal") - F.col("n_wrong"))
    return joined.select("output_path", "run_id", "job_name", "n_equal", "n_wrong", "n_missing", "n_extra", "n_invalid")
