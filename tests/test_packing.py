"""Packs of made-up files, each read back and held against its original."""

from collections import defaultdict

from ingestkit.operators.filestore import FileStore
from ingestkit.plans import store

SIZE = 100


def test_every_file_comes_back_from_its_pack(spark, scratch):
    sizes = [0, 1, 20, 50, 51, 99, 100, 101, 350, 0, 7] * 12
    files = [(f"/landing/{'hot' if i % 3 else f'd{i % 5}'}/f {i}.é", i, size) for i, size in enumerate(sizes)]
    content = {path: bytes([i % 251]) * size for path, i, size in files}
    rows = spark.createDataFrame([(path, False, bytearray(data)) for path, data in content.items()], "path string, is_dir boolean, content binary")
    source, packs = FileStore(scratch + "/source"), FileStore(scratch + "/packs")
    store.write_rows(spark, rows, source, scratch + "/written")
    found = store.compact_files(spark, source, packs, scratch + "/index", pack_size=SIZE).collect()
    assert {row.path for row in found} == set(content) and len(found) == len(content)

    held = defaultdict(list)
    for row in found:
        with open(f"{scratch}/packs{row.pack}", "rb") as pack:
            whole = pack.read()
        assert whole[row.start : row.start + row.length] == content[row.path]
        held[row.pack].append((row.start, row.length, row.path, len(whole)))
    directories = defaultdict(lambda: [0, 0])
    for ranges in held.values():
        ranges.sort()
        assert all(a + n <= b for (a, n, *_), (b, *_) in zip(ranges, ranges[1:]))
        assert ranges[0][3] <= SIZE or sum(n > 0 for _, n, *_ in ranges) == 1
        (parent,) = {path.rsplit("/", 1)[0] for _, _, path, _ in ranges}
        directories[parent][0] += 1
        directories[parent][1] += ranges[0][3]
    assert all(packs <= 1 + 2 * total / SIZE for packs, total in directories.values())
    assert store.file_inventory_in(spark, source, ["/"]).count() == len(content)
