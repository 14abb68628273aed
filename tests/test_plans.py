"""The physical plans have the shape the jobs are designed for."""

import contextlib
import io

from ingestkit.plans import feed, lookups, positions, topics


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_word_count_stays_on_the_jvm(spark, sf001):
    p = plan(feed.word_count(spark, sf001))
    assert "EvalPython" not in p and "ArrowEvalPython" not in p
    assert "partial_count" in p  # combined inside each task before the shuffle
    assert "ReadSchema: struct<line_id:bigint,line:string>" in p


def test_word_pairs_are_shuffled_as_one_text(spark, sf001):
    p = plan(feed.bigram_counts(spark, sf001))
    assert "hashpartitioning(pair#" in p and "partial_count" in p
    scan = p.index("FileScan")
    assert p.rindex("Filter", 0, scan) > p.rindex("Exchange", 0, scan)  # lines without a pair stay where they are


def test_top_k_limits_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(feed.top_words_per_source(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in p and "Partial" in p and "Final" in p


def test_latest_versions_are_reduced_before_they_meet(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(lookups.latest_record_per_id(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # repeated rows meet by key and time, then one row per task and key: a record with many versions is spread
    exchanges = [line for line in p.splitlines() if "hashpartitioning" in line]
    assert len(exchanges) == 2
    assert sum("updated_at" in line for line in exchanges) == 1


def test_lookup_join_is_salted(spark, sf001):
    p = plan(lookups.lookup_by_id(spark, sf001))
    assert "_salt" in p and "xxhash64" in p



def test_alerts_and_positions_are_shuffled_to_their_ranges_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(positions.alert_position_context(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("FileScan") == 2  # alerts, telemetry
    by_range = [line for line in p.splitlines() if "REPARTITION_BY_COL" in line]
    assert sum("ReusedExchange" not in line for line in by_range) == 1


def test_records_are_shuffled_once_to_find_their_message(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(topics.dedupe_redelivered_messages(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("Exchange") == 1 and p.count("Sort [") == 1
