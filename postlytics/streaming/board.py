"""Streaming jobs over the per-batch region report files.

Report files land under ``<dir>/batch_id=N/``; each file is read once (the
file source records what it has read in its checkpoint), split into lines,
and typed with the same parser as the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.operators import board
from postlytics.operators.terms import watch_list
from postlytics.session import scratch_path
from postlytics.sources.fs import exists, write_once
from postlytics.streaming.runner import DRAIN_TRIGGER, run_foreach_batch

LINE_SPLIT = r"\r?\n"


def _report_files(spark: SparkSession, reports_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """(arrived, file_path, value) for every report file, as a stream."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{csv,txt}"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(reports_dir).select(F.col("_metadata.file_modification_time").alias("arrived"),
                                           F.col("_metadata.file_path").alias("file_path"), "value")


def _report_lines(files: DataFrame, *keep: str) -> DataFrame:
    """(batch_id, line_no, line) for every line of ``files``, and their columns ``keep``."""
    lines = files.select(*keep, board.batch_id_of(F.col("file_path")).alias("batch_id"),
                         F.posexplode(F.split("value", LINE_SPLIT, -1)).alias("pos", "line"))
    return lines.select(*keep, "batch_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def stream_report_lines(spark: SparkSession, reports_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """(batch_id, line_no, line) for every line of every report file, as a stream."""
    return _report_lines(_report_files(spark, reports_dir, max_files_per_trigger))


def stream_summary_csv(spark: SparkSession, reports_dir: str, out_dir: str | None = None,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed report rows written by a checkpointed file stream, read back."""
    out = out_dir or scratch_path(spark, "summary-rows")
    rows = board.summary_rows(stream_report_lines(spark, reports_dir, max_files_per_trigger))
    query = (rows.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint")
             .outputMode("append").trigger(**(trigger or DRAIN_TRIGGER)).start(f"{out}/rows"))
    query.awaitTermination()
    if not exists(spark, f"{out}/rows"):
        return spark.createDataFrame([], "batch_id BIGINT, line_no INT, n_posts BIGINT, "
                                         "avg_sentiment DOUBLE, location STRING")
    return spark.read.parquet(f"{out}/rows").select(*board.SUMMARY_COLUMNS)


#: What tells report files apart, in the order in which they arrived.
_FILE = ["arrived", "file_path"]
#: A region's place on the board; the largest is the latest.
_ENTRY = ["batch_id", "line_no", "avg_sentiment", "n_posts"]


def _boards(files: DataFrame, rows: DataFrame, before: DataFrame | None) -> DataFrame:
    """The whole board after each of ``files``, and without a file the one ``before`` them."""
    entries = rows.select("location", *_FILE, F.struct(*_ENTRY).alias("entry"))
    if before:
        entries = entries.unionByName(before, allowMissingColumns=True)
    every = files.select(*_FILE).distinct().crossJoin(entries.select("location").distinct())
    latest = entries.unionByName(every, allowMissingColumns=True).groupBy("location", *_FILE).agg(F.max("entry").alias("entry"))
    so_far = Window.partitionBy("location").orderBy(*_FILE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return latest.select("location", *_FILE, F.max("entry").over(so_far).alias("entry")).where("entry IS NOT NULL").select("location", *_FILE, "entry.*")


def _last_board(boards: DataFrame) -> DataFrame:
    """``location`` and ``entry`` of the last board: regions never leave it, and their entries only grow."""
    return boards.groupBy("location").agg(F.max(F.struct(*_ENTRY)).alias("entry"))


def region_board(spark: SparkSession, reports_dir: str, watch_terms: DataFrame, out_dir: str | None = None,
                 trigger: dict | None = None, max_files_per_trigger: int | None = 1_000) -> DataFrame:
    """The live region board: latest sentiment of each watched region.

    The board is refreshed with every report file: ``snapshots/epoch=N`` holds the whole board after each file of
    micro-batch N, in the order of arrival.  Files that wait together share a micro-batch, so a backlog is soon
    worked off.  The next micro-batch goes on from the last board, which is also what is returned.
    """
    out = out_dir or scratch_path(spark, "region-board")
    regions = watch_list(watch_terms, "region")
    snapshot = lambda epoch: f"{out}/snapshots/epoch={epoch}"

    def refresh(files: DataFrame, epoch: int) -> None:
        files.persist()
        rows = board.watch_locations(board.summary_rows(_report_lines(files, *_FILE), *_FILE), regions, *_FILE)
        usable = rows.filter(F.col("n_posts").isNotNull() & F.col("avg_sentiment").isNotNull())
        before = _last_board(spark.read.parquet(snapshot(epoch - 1))) if epoch else None
        write_once(_boards(files, usable, before), snapshot(epoch))
        files.unpersist()

    run_foreach_batch(_report_files(spark, reports_dir, max_files_per_trigger), refresh, f"{out}/_checkpoint", trigger).awaitTermination()
    if not exists(spark, f"{out}/snapshots"):
        return spark.createDataFrame([], "location STRING, avg_sentiment DOUBLE, n_posts BIGINT, batch_id BIGINT")
    boards = spark.read.parquet(f"{out}/snapshots")
    last = boards.join(boards.agg(F.max("epoch").alias("epoch")), "epoch")
    return _last_board(last).select("location", "entry.avg_sentiment", "entry.n_posts", "entry.batch_id")
