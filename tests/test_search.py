"""The word index against a plain Python index of the same files."""

import re

from ingestkit.plans import search


def indexed(files):
    found = {}
    for path, content in files:
        try:
            text = bytes(content or b"").decode("utf-8")
        except UnicodeDecodeError:
            continue
        for number, line in enumerate(re.split(r"\r?\n", text), 1):
            for word in filter(None, line.split(" ")):
                found.setdefault((word, path), []).append(number)
    return {key: (len(lines), sorted(set(lines))) for key, lines in found.items()}


def as_dict(rows):
    return {(row.word, row.path): (row.occurrences, row.lines) for row in rows}


def test_index_of_the_store(spark, sf001, odd):
    for folder in (sf001, odd):
        files = spark.read.parquet(f"{folder}/file_tree.parquet").filter("NOT is_dir").select("path", "content").collect()
        got = search.file_search_index(spark, folder).collect()
        assert as_dict(got) == indexed(files) and len(got) == len(as_dict(got))


def test_a_search_reads_one_slot(spark, scratch):
    # made-up files with odd line ends
    files = [
        ("/a", b"x  y\r\nx\ry x\r\r\n\n x"), ("/b", b"x\xff"), ("/c", b""), ("/d", None), ("/e", "\tX é x".encode()), ("/f", b"x\r"),
    ]
    table = spark.createDataFrame([(path, content and bytearray(content)) for path, content in files], "path string, content binary")
    search.write_index(search.words_of_files(table), scratch + "/index")
    want = indexed(files)
    assert as_dict(search.read_index(spark, scratch + "/index").collect()) == want
    found = search.find_word(spark, scratch + "/index", "x")
    assert as_dict(found.collect()) == {key: value for key, value in want.items() if key[0] == "x"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(slot" in plan and "EqualTo(word,x)" in plan
    assert search.find_word(spark, scratch + "/index", "none").collect() == []
