"""Reports over the text line feed (``line_feed``).

Lines arrive from text sockets; a line delivered twice carries the same
``line_id`` and is counted once.  Words are the tokens of
``ingestkit.functions.text.tokens``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.functions.text import SPACE, token_count, tokens, utf8_length
from ingestkit.functions.time import seconds_between, slice_end, truncate
from ingestkit.operators.ordered import DEFAULT_CHUNK, running_max_before
from ingestkit.operators.ranking import top_k
from ingestkit.operators.sketches import frequent_items
from ingestkit.session import use_utc
from ingestkit.sources.tables import read_distinct, read_table

# DuckDB view of the distinct lines with their tokens, shared by the
# reference SQL of the reports below.
TOKENS_SQL_CTE = """
lines AS (SELECT DISTINCT line_id, source, arrival_ts, line FROM line_feed),
toks AS (
  SELECT line_id, source, arrival_ts, line,
    CASE WHEN line IS NULL THEN []::VARCHAR[]
         WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM lines),
words AS (
  SELECT line_id, source, arrival_ts, unnest(range(len(t))) AS pos, unnest(t) AS word
  FROM toks)
"""


def distinct_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The feed with each line_id once, projected to ``columns``."""
    use_utc(spark)
    cols = columns or ("line_id", "source", "arrival_ts", "line")
    if "line_id" not in cols:
        cols = ("line_id",) + tuple(cols)
    return read_distinct(spark, folder, "line_feed", *cols)


# --- tokens and word counts ------------------------------------------------


def explode_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token: ``keep..., pos, word``."""
    return lines.select(*keep, F.posexplode(tokens("line")).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every distinct line, with its 0-based position."""
    lines = distinct_lines(spark, folder, "line_id", "line")
    return explode_tokens(lines, "line_id")


TOKENIZE_LINES_SQL = "WITH" + TOKENS_SQL_CTE + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM words
"""


def count_words(words: DataFrame, *keys: str) -> DataFrame:
    """``keys..., word, n``: partial counts per task, one shuffle by word."""
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token over all distinct lines (empty token included)."""
    lines = distinct_lines(spark, folder, "line_id", "line")
    return count_words(lines.select(F.explode(tokens("line")).alias("word")))


WORD_COUNT_SQL = "WITH" + TOKENS_SQL_CTE + """
SELECT word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY word
"""


def micro_batch_slices(spark: SparkSession, folder: str, interval: int = 6) -> DataFrame:
    """Label each distinct line with the end of its epoch-aligned arrival slice."""
    lines = distinct_lines(spark, folder, "line_id", "source", "arrival_ts")
    return lines.select("line_id", "source", slice_end("arrival_ts", interval).alias("slice_end"))


MICRO_BATCH_SLICES_SQL = """
SELECT DISTINCT line_id, source,
  make_timestamp((epoch_us(arrival_ts) // 6000000 + 1) * 6000000) AS slice_end
FROM line_feed
"""


def distinct_words_per_slice(spark: SparkSession, folder: str, interval: int = 6) -> DataFrame:
    """Token count and exact distinct words of every arrival slice with tokens."""
    lines = distinct_lines(spark, folder, "line_id", "arrival_ts", "line")
    words = lines.select(
        slice_end("arrival_ts", interval).alias("batch_end"), F.explode(tokens("line")).alias("word")
    )
    # Pre-aggregate (slice, word) so a burst slice is combined map-side before
    # the shuffle; the distinct count then runs over one row per word.
    per_word = words.groupBy("batch_end", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_word.groupBy("batch_end").agg(
        F.sum("n").cast("long").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )


DISTINCT_WORDS_PER_SLICE_SQL = "WITH" + TOKENS_SQL_CTE + """
SELECT make_timestamp((epoch_us(arrival_ts) // 6000000 + 1) * 6000000) AS batch_end,
  CAST(count(*) AS BIGINT) AS tokens, CAST(count(DISTINCT word) AS BIGINT) AS distinct_words
FROM words GROUP BY 1
"""


def top_words_per_source(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words of each source."""
    lines = distinct_lines(spark, folder, "line_id", "source", "line")
    words = lines.select("source", F.explode(tokens("line")).alias("word")).filter(
        F.col("word") != ""
    )
    counts = count_words(words, "source")
    ranked = top_k(counts, ["source"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("source", F.col("rank").cast("int"), "word", "n")


TOP_WORDS_PER_SOURCE_SQL = "WITH" + TOKENS_SQL_CTE + """,
c AS (SELECT source, word, count(*) AS n FROM words WHERE word <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS rank FROM c)
SELECT source, CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 20
"""


def bigram_counts(spark: SparkSession, folder: str, min_count: int = 2) -> DataFrame:
    """Adjacent token pairs within lines occurring at least ``min_count`` times.

    A pair is counted as one text, ``first second``, which takes less room in
    the shuffle than two; tokens have no space, so it splits into the same two.
    """
    lines = distinct_lines(spark, folder, "line_id", "line")
    split = lines.select(tokens("line").alias("t")).filter(F.size("t") >= 2)
    pairs = F.arrays_zip(
        F.slice("t", 1, F.size("t") - 1).alias("first"),
        F.slice("t", 2, F.size("t") - 1).alias("second"),
    )
    exploded = split.select(F.explode(pairs).alias("p")).select(
        F.concat("p.first", F.lit(SPACE), "p.second").alias("pair")
    )
    counts = exploded.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= min_count).select(
        F.substring_index("pair", SPACE, 1).alias("first"), F.substring_index("pair", SPACE, -1).alias("second"), "n"
    )


BIGRAM_COUNTS_SQL = "WITH" + TOKENS_SQL_CTE + """,
pairs AS (
  SELECT a.word AS first, b.word AS second
  FROM words a JOIN words b ON a.line_id = b.line_id AND b.pos = a.pos + 1)
SELECT first, second, CAST(count(*) AS BIGINT) AS n FROM pairs GROUP BY 1, 2 HAVING count(*) >= 2
"""


def line_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts, blank and null lines, characters, widest line and tokens per source."""
    lines = distinct_lines(spark, folder, "line_id", "source", "line")
    line = F.col("line")
    agg = lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(line.isNull()).alias("null_lines"),
        F.count_if(line.isNotNull() & (F.rtrim(line, F.lit(" ")) == "")).alias("blank_lines"),
        F.coalesce(F.sum(F.char_length(line)), F.lit(0)).cast("long").alias("chars_total"),
        F.max(utf8_length(line)).alias("bytes_max"),
        F.sum(token_count(line)).cast("long").alias("tokens_total"),
    )
    nonnull = F.col("lines") - F.col("null_lines")
    return agg.withColumn(
        "mean_tokens", F.when(nonnull > 0, F.col("tokens_total") / nonnull)
    )


LINE_LENGTH_STATS_SQL = "WITH" + TOKENS_SQL_CTE + """
SELECT source, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE line IS NULL) AS BIGINT) AS null_lines,
  CAST(count(*) FILTER (WHERE line IS NOT NULL AND rtrim(line, ' ') = '') AS BIGINT) AS blank_lines,
  CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS chars_total,
  CAST(max(coalesce(octet_length(encode(line)), 0)) AS BIGINT) AS bytes_max,
  CAST(sum(len(t)) AS BIGINT) AS tokens_total,
  CASE WHEN count(line) > 0 THEN sum(len(t)) / count(line) END AS mean_tokens
FROM toks GROUP BY source
"""


def word_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival, first line and number of lines of every non-empty word."""
    lines = distinct_lines(spark, folder, "line_id", "arrival_ts", "line")
    # array_distinct makes each (line, word) appear once without a shuffle.
    words = lines.select(
        "line_id", "arrival_ts", F.explode(F.array_distinct(tokens("line"))).alias("word")
    ).filter(F.col("word") != "")
    agg = words.groupBy("word").agg(
        F.min(F.struct("arrival_ts", "line_id")).alias("first"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select(
        "word",
        F.col("first.arrival_ts").alias("first_at"),
        F.col("first.line_id").alias("first_line_id"),
        "lines",
    )


WORD_FIRST_SEEN_SQL = "WITH" + TOKENS_SQL_CTE + """,
w AS (SELECT DISTINCT line_id, arrival_ts, word FROM words WHERE word <> '')
SELECT word, min(arrival_ts) AS first_at,
  arg_min(line_id, (arrival_ts, line_id)) AS first_line_id,
  CAST(count(*) AS BIGINT) AS lines
FROM w GROUP BY word
"""


def source_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and UTF-8 bytes received per source and minute."""
    lines = distinct_lines(spark, folder, "line_id", "source", "arrival_ts", "line")
    return lines.groupBy("source", truncate("arrival_ts", "minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(utf8_length("line")).cast("long").alias("bytes")
    )


SOURCE_THROUGHPUT_SQL = """
WITH lines AS (SELECT DISTINCT line_id, source, arrival_ts, line FROM line_feed)
SELECT source, date_trunc('minute', arrival_ts) AS minute, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(coalesce(octet_length(encode(line)), 0)) AS BIGINT) AS bytes
FROM lines GROUP BY 1, 2
"""


# --- ordering and lateness -------------------------------------------------

def late_lines(
    lines: DataFrame, delay_seconds: int = 60, chunk: int = DEFAULT_CHUNK, distinct: bool = False
) -> DataFrame:
    """Per line: the greatest earlier arrival of its source (by line_id) and lateness.

    Adds ``prev_max`` and ``late`` to ``line_id, source, arrival_ts``.  The
    scan is chunked by line_id, so a source holding a third of the feed is
    still spread over many tasks.
    """
    scanned = running_max_before(lines, ["source"], "line_id", "arrival_ts", "prev_max", chunk, distinct)
    late = F.col("arrival_ts") < F.col("prev_max") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return scanned.withColumn("late", F.coalesce(late, F.lit(False)))


def late_line_report(spark: SparkSession, folder: str, delay_seconds: int = 60) -> DataFrame:
    """Lines per source that arrived behind the source's progress by more than the delay."""
    use_utc(spark)
    lines = read_table(spark, folder, "line_feed").select("line_id", "source", "arrival_ts")
    # copies are dropped inside the scan's own (source, chunk) shuffle
    flagged = late_lines(lines, delay_seconds, distinct=True)
    lag = F.when(F.col("late"), seconds_between("prev_max", "arrival_ts"))
    return flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("late")).alias("late"),
        F.coalesce(F.max(lag), F.lit(0)).cast("long").alias("max_lag_s"),
    )


LATE_LINE_REPORT_SQL = """
WITH lines AS (SELECT DISTINCT line_id, source, arrival_ts FROM line_feed),
m AS (SELECT *, max(arrival_ts) OVER (PARTITION BY source ORDER BY line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM lines),
f AS (SELECT *, coalesce(arrival_ts < prev_max - INTERVAL 60 SECOND, false) AS late FROM m)
SELECT source, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late,
  CAST(coalesce(max(CASE WHEN late THEN (epoch_us(prev_max) - epoch_us(arrival_ts)) // 1000000 END), 0) AS BIGINT)
    AS max_lag_s
FROM f GROUP BY source
"""


def source_sessions(spark: SparkSession, folder: str, gap_seconds: int = 300) -> DataFrame:
    """Sessions of each source: runs of lines with no silence over ``gap_seconds``.

    Lines are first folded into one row per (source, minute) -- first and last
    arrival, lines and tokens.  A silence longer than the gap cannot fall
    inside a minute, so sessions are found on the minute rows, whose number
    grows with the time span, not with the number of lines.
    """
    lines = distinct_lines(spark, folder, "line_id", "source", "arrival_ts", "line")
    # buckets no wider than the gap, so no session break falls inside one
    width_us = min(60, gap_seconds) * 1_000_000
    bucket = F.floor(F.unix_micros("arrival_ts") / F.lit(width_us)).alias("b")
    minutes = lines.groupBy("source", bucket).agg(
        F.min("arrival_ts").alias("first_ts"),
        F.max("arrival_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(token_count("line")).cast("long").alias("tokens"),
    )
    w = Window.partitionBy("source").orderBy("b")
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    starts = minutes.withColumn(
        "new", F.coalesce(F.col("first_ts") - F.lag("last_ts").over(w) > gap, F.lit(True)).cast("int")
    ).withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("source", "session").agg(
        F.min("first_ts").alias("session_start"),
        (F.max("last_ts") + gap).alias("session_end"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("tokens").cast("long").alias("tokens"),
    ).drop("session")


SOURCE_SESSIONS_SQL = "WITH" + TOKENS_SQL_CTE + """,
o AS (SELECT source, arrival_ts, len(t) AS n,
        lag(arrival_ts) OVER (PARTITION BY source ORDER BY arrival_ts) AS prev FROM toks),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR arrival_ts - prev > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY source ORDER BY arrival_ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT source, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 5 MINUTE AS session_end,
  CAST(count(*) AS BIGINT) AS lines, CAST(sum(n) AS BIGINT) AS tokens
FROM s GROUP BY source, sid
"""


def slice_volume_anomalies(
    spark: SparkSession, folder: str, history: int = 30, threshold: float = 4.0
) -> DataFrame:
    """Minutes whose line count departs from the source's previous ``history`` minutes.

    Silent minutes count as 0 between a source's first and last minute.  The
    window runs over one row per (source, minute), so its size follows the
    time span, not the line volume.
    """
    lines = distinct_lines(spark, folder, "line_id", "source", "arrival_ts")
    counts = lines.groupBy("source", truncate("arrival_ts", "minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("count")
    )
    spans = counts.groupBy("source").agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    grid = spans.select(
        "source", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute")
    )
    filled = grid.join(counts, ["source", "minute"], "left").fillna(0, ["count"])
    w = Window.partitionBy("source").orderBy("minute").rowsBetween(-history, -1)
    stats = filled.select(
        "source",
        "minute",
        F.col("count").cast("long").alias("count"),
        F.count(F.lit(1)).over(w).alias("k"),
        F.avg("count").over(w).alias("mean"),
        F.stddev_pop("count").over(w).alias("sd"),
    )
    z = (F.col("count") - F.col("mean")) / F.col("sd")
    return (
        stats.filter((F.col("k") == history) & (F.col("sd") > 0))
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > threshold)
        .select("source", "minute", "count", "mean", "z")
    )


SLICE_VOLUME_ANOMALIES_SQL = """
WITH lines AS (SELECT DISTINCT line_id, source, arrival_ts FROM line_feed),
c AS (SELECT source, date_trunc('minute', arrival_ts) AS minute, count(*) AS cnt FROM lines GROUP BY 1, 2),
sp AS (SELECT source, min(minute) AS lo, max(minute) AS hi FROM c GROUP BY 1),
g AS (SELECT source, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM sp),
f AS (SELECT g.source, g.minute, coalesce(c.cnt, 0) AS cnt FROM g LEFT JOIN c USING (source, minute)),
s AS (SELECT *, count(*) OVER w AS k, avg(cnt) OVER w AS mean, stddev_pop(cnt) OVER w AS sd
      FROM f WINDOW w AS (PARTITION BY source ORDER BY minute ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT source, minute, CAST(cnt AS BIGINT) AS count, mean, (cnt - mean) / sd AS z
FROM s WHERE k = 30 AND sd > 0 AND abs((cnt - mean) / sd) > 4
"""


# --- sketches ---------------------------------------------------------------


def approx_distinct_words_per_hour(
    spark: SparkSession, folder: str, rsd: float = 0.01
) -> DataFrame:
    """Exact token count and HyperLogLog++ distinct-word estimate per source and hour."""
    lines = distinct_lines(spark, folder, "line_id", "source", "arrival_ts", "line")
    words = lines.select(
        "source", truncate("arrival_ts", "hour").alias("hour"), F.explode(tokens("line")).alias("word")
    )
    return words.groupBy("source", "hour").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).alias("approx_distinct"),
    )


def approx_heavy_words(
    spark: SparkSession, folder: str, support: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Words taking at least ``support`` of all tokens, from bounded per-task summaries.

    Each task keeps ``ceil(1/error) * 2`` counters; estimates never undercount
    and overcount by at most ``error / 2`` of all tokens, so every word above
    ``support`` is returned and none below ``support - error``.
    """
    lines = distinct_lines(spark, folder, "line_id", "line")
    words = lines.select(F.explode(tokens("line")).alias("word"))
    capacity = int(2 / error) + 1
    est = frequent_items(words, [], "word", capacity)
    return est.filter(F.col("est_n") >= F.lit(support) * F.col("total")).select(
        "word", F.col("est_n").cast("long")
    )
