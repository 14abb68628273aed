"""A named consumer of a broker, with a stand-in for the broker's connector.

The stand-in reads made-up records from a file.  It refuses options that the
real connector would not accept or that would lose records.
"""

import datetime as dt
import json

from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.streaming.readwriter import DataStreamReader

from ingestkit.streaming.landing import run_broker_ingest

SENT = dt.datetime(2026, 3, 1)


class FileReader(SimpleDataSourceStreamReader):
    def __init__(self, path, topics):
        self.path, self.topics = path, topics

    def initialOffset(self):
        return {"line": 0}

    def records(self, start, end=None):
        with open(self.path) as lines:
            found = [json.loads(line) for line in lines][start:end]
        rows = [
            (*(None if text is None else text.encode() for text in (key, value)), topic, partition, offset, SENT)
            for topic, partition, offset, key, value in found
            if topic in self.topics
        ]
        return rows, start + len(found)

    def read(self, start):
        rows, end = self.records(start["line"])
        return iter(rows), {"line": end}

    def readBetweenOffsets(self, start, end):
        return iter(self.records(start["line"], end["line"])[0])


class StandInConnector(DataSource):
    @classmethod
    def name(cls):
        return "records_in_a_file"

    def schema(self):
        return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

    def simpleStreamReader(self, schema):
        assert self.options["startingOffsets"] == "earliest"
        assert self.options["kafka.group.id"] == "reports"
        return FileReader(self.options["kafka.bootstrap.servers"], self.options["subscribe"].split(","))


def test_a_consumer_goes_on_where_it_stopped(spark, scratch, monkeypatch):
    spark.dataSource.register(StandInConnector)
    formats, choose = {"kafka": StandInConnector.name()}, DataStreamReader.format
    monkeypatch.setattr(DataStreamReader, "format", lambda reader, name: choose(reader, formats.get(name, name)))
    broker, table = scratch + "/records", scratch + "/table"
    # a record delivered twice, one without key and value, and one of another topic
    first = [("a", 0, 0, "k", "v"), ("b", 0, 0, None, None), ("a", 0, 0, "k", "v"), ("c", 0, 0, "k", "v")]
    later = [("a", 0, 1, "k", "é"), ("b", 0, 0, None, None), ("b", 1, 0, "", "w")]
    sent = set()
    for records in (first, later):
        with open(broker, "a") as lines:
            lines.writelines(json.dumps(record) + "\n" for record in records)
        sent.update(records)
        landed = run_broker_ingest(spark, "reports", ["a", "b"], broker, table).collect()
        got = [(row.topic, row.partition, row.offset, row.key_text, row.value_text) for row in landed]
        assert sorted(got, key=str) == sorted((record for record in sent if record[0] != "c"), key=str)
        assert {row.ts for row in landed} == {SENT}
    assert {row.batch_id for row in landed} == {0, 1}
