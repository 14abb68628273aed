"""Landed list elements against SQL, in any order of states."""

from pyspark.sql import functions as F

from ingestkit.sources.tables import read_stream
from ingestkit.streaming import liststore
from tests.oracle import assert_matches


def test_elements_match_sql(spark, sf001, odd, capsys):
    for folder in (sf001, odd):
        assert_matches(liststore.list_store_stream_ingest(spark, folder), folder, liststore.LIST_STORE_STREAM_INGEST_SQL)
    assert capsys.readouterr().out


def test_later_states_first_and_restarts(spark, sf0001, scratch):
    states = spark.read.parquet(f"{sf0001}/list_store.parquet")
    middle = states.agg(F.expr("percentile_approx(unix_micros(taken_at), 0.5)")).first()[0]
    late = F.unix_micros("taken_at") > middle
    for part, rows in enumerate([states.filter(late), states.filter(~late), states]):
        rows.coalesce(1).write.parquet(f"{scratch}/in/part{part}")
        stream = read_stream(spark, scratch + "/in", "list_store", "*.parquet", recursive=True)
        liststore.run_list_store_ingest(stream, scratch + "/table", scratch + "/checkpoint", preview=0)
    assert_matches(liststore.read_elements(spark, scratch + "/table"), sf0001, liststore.LIST_STORE_STREAM_INGEST_SQL)


def test_only_the_lists_asked_for(spark, sf0001):
    key = spark.read.parquet(f"{sf0001}/list_store.parquet").filter("size(elements) > 0").first().list_key
    found = liststore.list_store_stream_ingest(spark, sf0001, keys=[key])
    assert [row.list_key for row in found.select("list_key").distinct().collect()] == [key]
