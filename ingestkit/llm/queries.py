"""The corpus operations applied to the tables of a corpus folder.

Every function takes ``(spark, folder)`` and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.llm.alignment import align_tokenizers
from ingestkit.llm.bpe import decode, encode, load_ranks
from ingestkit.llm.exactdup import exact_duplicates
from ingestkit.llm.licenses import scan_licenses
from ingestkit.llm.lines import drop_boilerplate
from ingestkit.llm.mixing import mix_sources, word_count
from ingestkit.llm.neardup import near_duplicates
from ingestkit.llm.phrases import collocations
from ingestkit.llm.quality import with_repetition
from ingestkit.llm.repeats import remove_repeats
from ingestkit.llm.tables import corpus_table
from ingestkit.llm.urls import judge_urls

#: Verdict, host and path of the site rules in force.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition scores and verdict of every document."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_repetition(docs).select("doc_id", "repetition.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document.

    Sources in code point order, null last, weigh 3, 1, 2, repeating, and none
    gives more than twice its size.
    """
    docs = corpus_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    # one row per source, numbered in one task
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().withColumn(
        "weight", F.element_at(F.array(*map(F.lit, (3.0, 1.0, 2.0))), (number - 1) % 3 + 1)
    )
    mixed = mix_sources(docs, weights, share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License families and notices found in every document."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "license.*")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that their source repeats everywhere."""
    return drop_boilerplate(corpus_table(spark, folder, "documents").select("doc_id", "source", "text"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    ranks = load_ranks()
    tokens = decode(encode(docs, ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates on two-word shingles, and the document kept of each."""
    return near_duplicates(corpus_table(spark, folder, "documents"), shingle=2, percent=80)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when all 200-byte strings that start more
    than once in the corpus are removed."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    removed = remove_repeats(docs)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return removed.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("removed.kept")).alias("n_removed"),
        F.size("removed.starts").cast("long").alias("n_spans"),
        F.sha2("removed.kept", 256).alias("kept_sha256"),
    )


def phrase_list(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of every language."""
    return collocations(corpus_table(spark, folder, "documents"), longest=3, least=10, inside=50, top=2000)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document."""
    aligned = align_tokenizers(corpus_table(spark, folder, "documents"))
    counts = [name for name in aligned.columns if name not in {"doc_id", "groups"}]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", *counts, digest.alias("groups_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one that stays of each."""
    return exact_duplicates(corpus_table(spark, folder, "documents"))
