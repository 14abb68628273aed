"""The corpus pipeline: from raw documents to token ids.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, folder)``
and returns the documents that go on, with the columns of ``documents``; the
last returns their token ids.  ``run`` writes every stage's result to the
shared checkpoint folder, so a stage starts from a table on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.bpe import encode, load_ranks
from ingestkit.llm.lines import drop_boilerplate
from ingestkit.llm.mixing import mix_sources, repeated, word_count
from ingestkit.llm.neardup import near_duplicates
from ingestkit.llm.quality import with_repetition
from ingestkit.llm.tables import corpus_table, written

#: The mix holds 1.5 times the words that reach it.  A source weighs its size
#: to this power, which lifts small sources over large ones.
MIX_SHARE, MIX_POWER = 1.5, 0.8


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    return with_repetition(docs, out="_repetition").filter("_repetition.kept").drop("_repetition")


def site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    cleaned = drop_boilerplate(docs, dropped="_dropped")
    length = F.when(F.col("_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).drop("_dropped")


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_duplicates(docs).filter("kept and doc_id is not null").select("doc_id")
    one = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return one.unionByName(docs.filter("doc_id is null"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents repeated or left out so that sources come nearest to their weights."""
    sized = docs.withColumn("_size", word_count(F.col("text")))
    weights = sized.groupBy("source").agg(F.pow(F.sum("_size") + F.lit(1), F.lit(MIX_POWER)).alias("weight"))
    mixed = repeated(mix_sources(sized, weights, MIX_SHARE, size="_size", whole=True), size="_size")
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and the token ids of every document of the mix."""
    return encode(docs, load_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", site_lines),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
