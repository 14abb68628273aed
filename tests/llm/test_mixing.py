"""Mixes against a plain water-filling and their own bounds."""

from collections import defaultdict

from ingestkit.llm.mixing import mix_sources, repeated, word_count


def filled(sizes, weights, total, epochs):
    """Targets by clamping the overfull sources again and again."""
    target, free = {}, set(sizes)
    while free:
        left = total - sum(target.values())
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level >= epochs * sizes[s]}
        if not over:
            return target | {s: weights[s] * level for s in free}
        target |= {s: epochs * sizes[s] for s in over}
        free -= over
    return target


def mixed(spark, rows, weights, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, taken string")
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    return mix_sources(docs, table, **options)


def test_targets_are_met_to_the_word_and_reruns_agree(spark):
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, "": 3.0, None: 1.0}
    rows = [(i, "a" if i % 3 else [*weights][i % 5], i * 7919 % 400, "mine") for i in range(900)]
    rows.append((900, "c", None, None))
    sizes = defaultdict(int)
    for _, source, size, _ in rows:
        sizes[source] += size or 0
    out = mixed(spark, rows, weights, share=1.5).collect()
    assert len(out) == len(rows)
    want = filled(sizes, weights, 1.5 * sum(sizes.values()), 2)
    taken = defaultdict(int)
    for row in out:
        assert row.source_size == sizes[row.source]
        assert abs(row.target - want[row.source]) < 1e-6 * want[row.source]
        assert 0 <= row.taken <= 2 * (row.size or 0)
        taken[row.source] += row.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(map(str, out)) == sorted(map(str, mixed(spark, rows, weights, share=1.5).collect()))


def test_whole_documents_come_nearest_to_the_targets(spark):
    weights = {"a": 3.0, "b": 1.0, "c": 2.0}
    rows = [(i, "abc"[i % 3], 50 + i * 7919 % 400, None) for i in range(300)]
    cut = {row.doc_id: row for row in mixed(spark, rows, weights, share=0.7).collect()}
    out = mixed(spark, rows, weights, share=0.7, whole=True).collect()
    assert any(row.taken % row.size for row in cut.values())
    for row in out:
        assert row.taken % row.size == 0 and abs(row.taken - cut[row.doc_id].taken) <= row.size / 2


def test_odd_inputs(spark):
    assert mixed(spark, [], {"a": 1.0}, share=1.5).count() == 0
    empty = mixed(spark, [(1, "a", 0, None), (2, "a", None, None)], {"a": 1.0}, share=1.5).collect()
    assert [(row.target, row.taken) for row in empty] == [(0.0, 0), (0.0, 0)]
    # repeated rows are taken alike
    same = mixed(spark, [(1, "a", 10, None)] * 3 + [(2, "b", 30, None)], {"a": 1.0, "b": 3.0}, share=0.5).collect()
    assert len({row.taken for row in same if row.doc_id == 1}) == 1


def test_repeated_copies_hold_the_words_taken(spark):
    text = " one  two\nthree\tfour "
    docs = spark.createDataFrame(
        [(1, text, 4, 9), (2, text, 4, 4), (3, text, 4, 0), (4, "", 0, 0), (5, "a b", 2, 1), (6, None, 0, 0)],
        "doc_id long, text string, size long, taken long",
    )
    words, copies = defaultdict(int), defaultdict(list)
    for row in repeated(docs).withColumn("n", word_count("text")).collect():
        words[row.doc_id] += row.n
        copies[row.doc_id].append(row.text)
    assert dict(words) == {1: 9, 2: 4, 5: 1}
    assert copies[1].count(text) == 2 and copies[5] == ["a "]
