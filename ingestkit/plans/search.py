"""An index of the words in the store's text files.

The index is a Parquet table in ``slots`` folders.  A word's folder follows
from its hash and rows are sorted by word, so a search opens one folder and
reads only the row groups that can hold the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.binary import utf8_text
from ingestkit.plans.files import files_only, tree
from ingestkit.session import work_dir

SLOTS = 32

#: Tasks that share the rows of one slot, so that a word in every file is spread.
SPREAD = 4

INDEX = "word string, path string, occurrences bigint, lines array<bigint>, slot int"


def slot_of(word: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(slots)).cast("int")


def words_of_files(files: DataFrame) -> DataFrame:
    """``word, path, occurrences, lines`` for the files ``path, content``.

    Lines end at LF or CRLF and count from 1; words are the runs between
    U+0020, compared exactly.  Content that is null or not wholly valid UTF-8
    gives no rows.
    """
    texts = files.select("path", utf8_text("content").alias("_text")).filter("_text IS NOT NULL")
    lines = texts.select("path", F.posexplode(F.split("_text", r"\r?\n", -1)).alias("_line", "_text"))
    words = lines.select("path", (F.col("_line") + 1).cast("long").alias("_line"), F.explode(F.split("_text", " ", -1)).alias("word"))
    return (
        words.filter("word <> ''")
        .groupBy("word", "path")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.array_sort(F.collect_set("_line")).alias("lines"))
    )


def write_index(words: DataFrame, index: str, slots: int = SLOTS) -> None:
    """Write the words of files as the new index ``index``."""
    placed = words.withColumn("slot", slot_of(F.col("word"), slots))
    spread = placed.repartition("slot", F.pmod(F.xxhash64("path"), F.lit(SPREAD)))
    spread.sortWithinPartitions("slot", "word", "path").write.partitionBy("slot").parquet(index)


def read_index(spark: SparkSession, index: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(index).drop("slot")


def find_word(spark: SparkSession, index: str, word: str, slots: int = SLOTS) -> DataFrame:
    """Files and lines that hold ``word``.  ``slots`` is the number that the
    index was written with."""
    held = spark.read.schema(INDEX).parquet(index)
    # the slot is worked out here, so that the plan names the one folder to read
    slot = spark.range(1).select(slot_of(F.lit(word), slots)).first()[0]
    return held.filter((F.col("slot") == slot) & (F.col("word") == word)).drop("slot")


def file_search_index(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Index the words of every text file in the store; returns the written index."""
    index = index or f"{work_dir(spark, 'file_search_index')}/index"
    write_index(words_of_files(files_only(tree(spark, folder))), index)
    return read_index(spark, index)
