"""Record files against reading each file whole; the files are made up."""

import json

import pytest

from ingestkit.operators.filestore import FileStore
from ingestkit.plans import recordfiles, store

FILES = {
    "/landing/a.csv": b"id,unit,value\r\n1,u,2\r\n-3,,04\n5,a b,6,7\nx,u,1\n\n99999999999999999999,u,1\n8,u,9",
    "/landing/b.csv": b"1,u,2\nid,unit,value\n",
    "/landing/a.json": b'{"id":1,"unit":"u","v":-2,"more":[1]}\n{"id":"1","unit":"u","v":2}\n[1]\n{"id":1,"unit":"u"}\r\n'
    b'{"id":1,"unit":"\xff","v":2}\n{"id":12345678901,"unit":"","v":0}\n{"id":1.5,"unit":"u","v":2}\nnull\n',
    "/landing/empty.json": b"", "/landing/d/one.csv": b"\n", "/landing/c.CSV": b"1,u,2\n", "/landing/long.csv": b"7," + b"u" * 90 + b",1\n2,u,3\r",
}


def integer(text):
    digits = text.removeprefix("-")
    return int(text) if digits.isascii() and digits.isdigit() and -(2**63) <= int(text) < 2**63 else None


def fields(path, line):
    try:
        text = line.decode()
        if path.endswith(".csv"):
            first, unit, last = text.split(",")
            found = integer(first), unit, integer(last)
        else:
            row = json.loads(text)
            found = row["id"], row["unit"], row["v"]
            found = found if [type(x) for x in found] == [int, str, int] else (None,)
    except (ValueError, KeyError, TypeError):
        return None
    return None if None in found else found


def expected(files=FILES):
    rows = {}
    for path, content in files.items():
        if not path.endswith((".csv", ".json")) or not content:
            continue
        lines = content.split(b"\n")
        lines = [x.removesuffix(b"\r") for x in lines[:-1]] + [x for x in lines[-1:] if x]
        for number, line in enumerate(lines, 1):
            if not (path.endswith(".csv") and number == 1 and line == b"id,unit,value"):
                rows[path, number] = fields(path, line)
    return rows


@pytest.mark.parametrize("range_bytes", [1, 7, 64, 1 << 20])
def test_lines_are_whole_and_numbered_across_ranges(spark, scratch, range_bytes):
    rows = [(path, False, bytearray(data)) for path, data in FILES.items()]
    source = FileStore(scratch + "/source")
    store.write_rows(spark, spark.createDataFrame(rows, "path string, is_dir boolean, content binary"), source, scratch + "/written")
    found = recordfiles.load_record_files(spark, source, scratch + "/out", range_bytes=range_bytes).collect()
    want = expected()
    assert {(r.path, r.line_no): (r.id, r.unit, r.value) if r.ok else None for r in found} == want
    assert len(found) == len(want)
    quarantine = {(r.path, r.line_no): bytes(r.line) for r in spark.read.parquet(scratch + "/out/ok=false").collect()}
    assert quarantine["/landing/a.csv", 4] == b"5,a b,6,7" and quarantine["/landing/long.csv", 2] == b"2,u,3\r"
