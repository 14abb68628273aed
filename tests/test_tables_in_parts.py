"""Stream jobs on tables that are folders of part files."""

import tempfile

import pytest

from ingestkit.sources.tables import read_table
from ingestkit.streaming import enrich, landing, liststore, words
from tests.oracle import rows

JOBS = [
    words.console_batch_print,
    landing.line_stream_landing,
    liststore.list_store_stream_ingest,
    landing.list_stream_ingest,
    words.processing_time_batches,
    words.running_word_totals,
    words.sliding_word_counts,
    words.socket_batch_word_count,
    enrich.stream_lookup_enrich,
    landing.topic_ingest_resumable,
]
TABLES = ["line_feed", "list_entries", "list_store", "topic_records", "lookup_calls", "dataset_records"]


@pytest.fixture(scope="module")
def parts(spark, sf0001) -> str:
    folder = tempfile.mkdtemp(prefix="ingestkit-parts-")
    for name in TABLES:
        read_table(spark, sf0001, name).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_parts_give_the_rows_of_a_single_file(spark, sf0001, parts, job):
    found = job(spark, parts)
    # there, the batch's end is the time of the run
    columns = [x for x in found.columns if x != "batch_end" or job is not words.processing_time_batches]
    wanted = rows(job(spark, sf0001).collect(), columns)
    assert wanted and rows(found.collect(), columns) == wanted
