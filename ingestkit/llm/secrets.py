"""Scans for secrets that learn from reviewed findings.

Every long run of key-like characters is a candidate.  Most are identifiers,
paths or checksums, so a random forest trained on labelled findings decides
by length, character transitions, the share covered by words of the corpus,
path marks and the neighbouring words.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.llm.frequent import most_frequent
from ingestkit.llm.tables import written

CANDIDATE = r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{20,}+={0,2}+"
#: The word at the end of what stands before a candidate, and at the start of what follows.
_BEFORE = r"(?:^|[^A-Za-z0-9+/_\-])([A-Za-z_]{2,40}+)[^A-Za-z0-9+/_\-\n]{1,5}+$"
_AFTER = r"^[^A-Za-z0-9\n]{1,4}+([A-Za-z_]{1,40}+)"
#: Characters that decide about these words.
_NEAR = 47
DICTIONARY_WORDS = 50_000
#: About so many labelled findings are used for training at most.
MOST_FINDINGS = 20_000
FEATURES = ["length", "switches", "digits", "clusters", "variety", "covered", "path", "before_odds", "after_odds"]


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``number`` (from 0 in the text), ``before``, ``value`` and
    ``after`` of every candidate.

    The words beside a candidate may belong to its neighbours too: one word can
    follow a key and name the next, and a long name is a candidate itself.
    """
    values = F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), F.lit(0))
    parts = F.struct(values.alias("values"), F.split(F.col(text), CANDIDATE, -1).alias("between"))

    def described(held: Column) -> Column:
        def one(value: Column, i: Column) -> Column:
            last = F.when(i > 0, F.get(held["values"], i - 1)).otherwise("")
            following = F.coalesce(F.get(held["values"], i + 1), F.lit(""))
            left = F.substring(F.concat(last, F.get(held["between"], i)), -_NEAR, _NEAR)
            right = F.substring(F.concat(F.get(held["between"], i + 1), following), 1, _NEAR)
            return F.struct(
                i.alias("number"),
                F.regexp_extract(left, _BEFORE, 1).alias("before"),
                value.alias("value"),
                F.regexp_extract(right, _AFTER, 1).alias("after"),
            )

        return F.transform(held["values"], one)

    # the outer transform holds the parts, so that a text is searched once and not per candidate
    return docs.select(key, F.inline(F.transform(F.array(parts), described)[0]))


def dictionary(docs: DataFrame, text: str = "text", most: int = DICTIONARY_WORDS) -> DataFrame:
    """The most frequent words of three letters or more in all documents."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,20}"), F.lit(0))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return most_frequent(written(counts, "dictionary"), most).select("word")


def _share(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.length(value)


def _features(found: DataFrame, words: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to findings with ``before``, ``value`` and ``after``."""
    value = F.col("value")
    # words of the value: runs of letters of one case, or a capital and small letters
    parts = F.array_distinct(F.transform(F.regexp_extract_all(value, F.lit("[A-Z]?[a-z]+|[A-Z]+"), F.lit(0)), lambda x: F.lower(x)))
    pieces = found.select("value", F.explode(parts).alias("word")).distinct()
    letters = pieces.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("_known"))
    shaped = found.join(letters, "value", "left").withColumns(
        {
            "length": F.length(value).cast("double"),
            "switches": _share(value, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z]{2})(?=[a-z])"),
            "digits": _share(value, "[0-9]"),
            "clusters": _share(value, "(?i)(?<=[bcdfghjklmnpqrstvwxz])(?=[bcdfghjklmnpqrstvwxz])"),
            "variety": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
            "covered": F.coalesce(F.least(F.col("_known") / F.length(value), F.lit(1.0)), F.lit(0.0)),
            "path": _share(value, "/"),
        }
    )
    joined = shaped.drop("_known")
    for name, odds in (("before", before), ("after", after)):
        joined = joined.withColumn("_word", F.lower(name)).join(odds.withColumnRenamed("odds", f"{name}_odds"), "_word", "left")
        joined = joined.withColumn(f"{name}_odds", F.coalesce(f"{name}_odds", F.lit(0.5))).drop("_word")
    return joined


class SecretModel:
    """A forest and what it needs to describe a candidate."""

    def __init__(self, findings: DataFrame, words: DataFrame, most_findings: int = MOST_FINDINGS, seed: int = 5) -> None:
        """Train on ``findings``: ``before``, ``value``, ``after`` and ``label``
        (1 for a secret, 0 for a false positive).  Of more than
        ``most_findings``, a seeded sample of about that many is used."""
        labelled = findings.filter("value is not null and label is not null").fillna("", ["before", "after"])
        share = min(1.0, most_findings / max(1, labelled.count()))
        drawn = F.pmod(F.xxhash64(F.lit(seed), "value", "before", "after"), F.lit(1_000_000)) < F.lit(1e6 * share)
        used = written(labelled.filter(drawn), "findings")
        self.words = words
        # how often the word beside a finding meant a secret, drawn to one half for rare words
        self.odds = [
            written(
                used.groupBy(F.lower(side).alias("_word")).agg(
                    ((F.sum("label") + 2.0) / (F.count(F.lit(1)) + 4.0)).alias("odds")
                ),
                "odds",
            )
            for side in ("before", "after")
        ]
        forest = RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=7, seed=seed, featureSubsetStrategy="onethird")
        described = _features(used, words, *self.odds).withColumn("label", F.col("label").cast("double"))
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        self.steps = PipelineModel([assembler, forest.fit(assembler.transform(described))])

    def judge(self, found: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``secret`` to candidates."""
        scored = self.steps.transform(_features(found, self.words, *self.odds))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
        return scored.select(*found.columns, "score", (F.col("score") >= 0.5).alias("secret"))


def scan_secrets(
    docs: DataFrame, findings: DataFrame, key: str = "doc_id", text: str = "text", most_findings: int = MOST_FINDINGS
) -> DataFrame:
    """Every candidate of every text with its verdict.

    Returns ``key``, ``number``, ``before``, ``masked`` (the first four
    characters), ``length``, ``score`` and ``secret``.  The value itself is
    not handed on, nor is a word before it that is as long as a candidate.  A null or empty text has no candidates; repeated rows give
    repeated findings; ``findings`` must hold both labels.
    """
    words = written(dictionary(docs, text), "dictionary")
    model = SecretModel(findings, words, most_findings)
    judged = model.judge(written(candidates(docs, key, text), "candidates"))

    def masked(value: str) -> Column:
        return F.concat(F.substring(value, 1, 4), F.lit("..."))

    before = F.when(F.length("before") >= 20, masked("before")).otherwise(F.col("before")).alias("before")
    return judged.select(
        key, "number", before, masked("value").alias("masked"), F.length("value").alias("length"), "score", "secret"
    )
