"""Word counts over the line stream.

- ``socket_batch_word_count``: counts reset every 6-second arrival batch,
  per source, as a classic socket word count prints them.
- ``running_word_totals``: totals carried across batches in state.
- ``sliding_word_counts``: one-minute windows sliding every 30 seconds.

Batches are epoch-aligned slices of ``arrival_ts``, so the same input gives
the same counts however the stream is cut into micro-batches.  Each
micro-batch counts only lines that were not delivered before, and lands
counts that add up; totals and windows are formed when they are read, so a
line counts in its own batch however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.text import tokens
from ingestkit.functions.time import slice_end
from ingestkit.plans.lists import batch_preview_rows
from ingestkit.session import use_utc, work_dir
from ingestkit.sources.tables import read_stream
from ingestkit.streaming.once import new_lines
from ingestkit.streaming.runner import drain, overwrite_batch, start

def batch_counts(lines: DataFrame, interval: int = 6) -> DataFrame:
    """``source, batch_end, word, n`` for a static set of lines: counts per
    source and arrival batch, never carried between batches."""
    words = lines.select(
        "source", slice_end("arrival_ts", interval).alias("batch_end"), F.explode(tokens("line")).alias("word")
    )
    return words.groupBy("source", "batch_end", "word").agg(F.count(F.lit(1)).alias("n"))


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("batch_end", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def run_socket_batch_word_count(
    stream: DataFrame, out: str, checkpoint: str, interval: int = 6, preview: bool = False
) -> None:
    """Count words per source and arrival batch of ``stream`` into ``out``.

    Each micro-batch writes its counts under its own ``batch_id``; a batch
    replayed after a failure overwrites the same folder.
    """

    def handle(df: DataFrame, batch_id: int) -> None:
        counts = batch_counts(new_lines(df, f"{checkpoint}/lines", batch_id), interval)
        overwrite_batch(counts, out, batch_id)
        if preview:
            counts.show(10, truncate=False)

    drain(stream, handle, checkpoint, None)


def read_batch_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """The landed counts, one row per (source, batch_end, word).

    A batch whose lines arrived in two micro-batches is summed here.
    """
    landed = spark.read.schema(COUNTS_SCHEMA).parquet(out)
    return landed.groupBy("source", "batch_end", "word").agg(F.sum("n").cast("long").alias("n"))


def socket_batch_word_count(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream ``line_feed`` from ``folder`` and count words per source and
    6-second arrival batch; returns the landed counts."""
    use_utc(spark)
    base = work_dir(spark, "socket_batch_word_count")
    out = out or f"{base}/counts"
    checkpoint = checkpoint or f"{base}/checkpoint"
    run_socket_batch_word_count(read_stream(spark, folder, "line_feed"), out, checkpoint)
    return read_batch_word_counts(spark, out)


SOCKET_BATCH_WORD_COUNT_SQL = """
WITH lines AS (SELECT DISTINCT line_id, source, arrival_ts, line FROM line_feed),
toks AS (
  SELECT source, make_timestamp((epoch_us(arrival_ts) // 6000000 + 1) * 6000000) AS batch_end,
    CASE WHEN line IS NULL THEN []::VARCHAR[] WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM lines),
w AS (SELECT source, batch_end, unnest(t) AS word FROM toks)
SELECT source, batch_end, word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY 1, 2, 3
"""


def start_processing_time_word_count(
    stream: DataFrame, out: str, checkpoint: str, every: str = "6 seconds"
):
    """The live form: a processing-time trigger counts whatever arrived in
    each trigger interval, per source, labelled by the trigger's time.
    Returns the running ``StreamingQuery``; the caller stops it."""

    def handle(df: DataFrame, batch_id: int) -> None:
        counts = (
            new_lines(df, f"{checkpoint}/lines", batch_id)
            .select("source", F.explode(tokens("line")).alias("word"))
            .groupBy("source", "word")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("batch_end", F.current_timestamp())
        )
        overwrite_batch(counts, out, batch_id)

    return start(stream, handle, checkpoint, processing_time=every)


def processing_time_batches(
    spark: SparkSession, folder: str, every: str = "6 seconds", out: str | None = None
) -> DataFrame:
    """Run the per-batch word count on a live processing-time trigger over
    the line feed until everything that has arrived is counted, then stop.

    Unlike ``socket_batch_word_count`` the batches are whatever each trigger
    found, so ``batch_end`` is the trigger time and results depend on timing.
    """
    use_utc(spark)
    base = work_dir(spark, "processing_time_batches")
    out = out or f"{base}/counts"
    query = start_processing_time_word_count(read_stream(spark, folder, "line_feed"), out, f"{base}/checkpoint", every)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(COUNTS_SCHEMA).parquet(out)


# --- running totals -----------------------------------------------------------

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("batch_end", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def run_running_word_totals(stream: DataFrame, out: str, checkpoint: str, interval: int = 6) -> None:
    """Land each micro-batch's word counts per arrival batch under ``out``.

    ``read_running_totals`` adds them up, so a line that comes late raises the
    totals of its own and all later batches.
    """

    def handle(df: DataFrame, batch_id: int) -> None:
        lines = new_lines(df, f"{checkpoint}/lines", batch_id)
        words = lines.select(slice_end("arrival_ts", interval).alias("batch_end"), F.explode(tokens("line")).alias("word"))
        overwrite_batch(words.groupBy("batch_end", "word").agg(F.count(F.lit(1)).alias("n")), out, batch_id)

    drain(stream, handle, checkpoint)


def running_word_totals(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream ``line_feed`` and keep running word totals across arrival batches."""
    use_utc(spark)
    base = work_dir(spark, "running_word_totals")
    out = out or f"{base}/totals"
    checkpoint = checkpoint or f"{base}/checkpoint"
    run_running_word_totals(read_stream(spark, folder, "line_feed"), out, checkpoint)
    return read_running_totals(spark, out)


def read_running_totals(spark: SparkSession, out: str) -> DataFrame:
    """Per word and arrival batch that holds it: its occurrences up to there.

    Counts are summed per batch first, so a frequent word has one row per
    arrival batch in the running sum.
    """
    landed = spark.read.schema(TOTALS_SCHEMA).parquet(out)
    counts = landed.groupBy("batch_end", "word").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("word").orderBy("batch_end"))
    return counts.select("batch_end", "word", upto.cast("long").alias("total"))


RUNNING_WORD_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT line_id, arrival_ts, line FROM line_feed),
toks AS (
  SELECT make_timestamp((epoch_us(arrival_ts) // 6000000 + 1) * 6000000) AS batch_end,
    CASE WHEN line IS NULL THEN []::VARCHAR[] WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM lines),
c AS (SELECT batch_end, word, count(*) AS n FROM (SELECT batch_end, unnest(t) AS word FROM toks) GROUP BY 1, 2)
SELECT batch_end, word, CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_end) AS BIGINT) AS total FROM c
"""


# --- sliding windows -----------------------------------------------------------

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_end", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def run_sliding_word_counts(stream: DataFrame, out: str, checkpoint: str, slide: int = 30) -> None:
    """Land word counts per ``slide`` seconds, of which the windows consist."""

    def handle(df: DataFrame, batch_id: int) -> None:
        lines = new_lines(df, f"{checkpoint}/lines", batch_id)
        words = lines.select(slice_end("arrival_ts", slide).alias("window_end"), F.explode(tokens("line")).alias("word"))
        overwrite_batch(words.groupBy("window_end", "word").agg(F.count(F.lit(1)).alias("n")), out, batch_id)

    drain(stream, handle, checkpoint)


def read_sliding_counts(spark: SparkSession, out: str, slide: int = 30, slides: int = 2) -> DataFrame:
    """Counts per word and window of ``slides`` slides: each landed count is
    added to every window that covers its slide."""
    landed = spark.read.schema(WINDOW_SCHEMA).parquet(out).groupBy("window_end", "word").agg(F.sum("n").alias("n"))
    ends = F.array(*[F.col("window_end") + F.expr(f"INTERVAL {slide * i} SECONDS") for i in range(slides)])
    covered = landed.select(F.explode(ends).alias("window_end"), "word", "n")
    return covered.groupBy("window_end", "word").agg(F.sum("n").cast("long").alias("n"))


def sliding_word_counts(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Word counts in one-minute windows sliding every 30 seconds, final after
    the stream has been read."""
    use_utc(spark)
    base = work_dir(spark, "sliding_word_counts")
    out = out or f"{base}/windows"
    checkpoint = checkpoint or f"{base}/checkpoint"
    run_sliding_word_counts(read_stream(spark, folder, "line_feed"), out, checkpoint)
    return read_sliding_counts(spark, out)


SLIDING_WORD_COUNTS_SQL = """
WITH lines AS (SELECT DISTINCT line_id, arrival_ts, line FROM line_feed),
toks AS (
  SELECT epoch_us(arrival_ts) // 30000000 AS k,
    CASE WHEN line IS NULL THEN []::VARCHAR[] WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM lines),
w AS (SELECT k, unnest(t) AS word FROM toks),
e AS (SELECT make_timestamp((k + 1) * 30000000) AS window_end, word FROM w
      UNION ALL SELECT make_timestamp((k + 2) * 30000000), word FROM w)
SELECT window_end, word, CAST(count(*) AS BIGINT) AS n FROM e GROUP BY 1, 2
"""


def console_batch_print(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    """Print the first ten lines and the first ten list elements of every
    micro-batch to the console, as the classic jobs print each batch.

    Returns the rows that were printed (``stream, batch_id, rank, text``).
    """
    use_utc(spark)
    base = work_dir(spark, "console_batch_print")
    checkpoint = checkpoint or f"{base}/checkpoint"
    out = f"{base}/printed"

    def lines_handler(df: DataFrame, batch_id: int) -> None:
        first = df.orderBy("arrival_ts", "line_id").limit(10)
        first.show(10, truncate=False)
        rows = first.select(
            F.lit("line_feed").alias("stream"),
            F.row_number().over(Window.orderBy("arrival_ts", "line_id")).alias("rank"),
            F.col("line").alias("text"),
        )
        overwrite_batch(rows, out + "/lines", batch_id)

    def lists_handler(df: DataFrame, batch_id: int) -> None:
        first = batch_preview_rows(df.withColumn("pushed_at", F.lit(0).cast("timestamp")))
        first.show(10, truncate=False)
        rows = first.select(F.lit("list_entries").alias("stream"), "rank", F.col("value").alias("text"))
        overwrite_batch(rows, out + "/lists", batch_id)

    drain(read_stream(spark, folder, "line_feed"), lines_handler, checkpoint + "/lines")
    drain(read_stream(spark, folder, "list_entries"), lists_handler, checkpoint + "/lists")
    schema = "stream string, rank int, text string, batch_id long"
    return spark.read.schema(schema).parquet(out + "/lines").unionByName(
        spark.read.schema(schema).parquet(out + "/lists")
    )
