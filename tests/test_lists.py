import pytest

from ingestkit.functions.globs import glob_to_regex, literal_prefix
from tests.oracle import assert_matches


def test_glob_translation(spark):
    cases = {
        "TRK_FEED:1*": (["TRK_FEED:1", "TRK_FEED:10", "TRK_FEED:100"], ["TRK_FEED:01", "trk_feed:1"]),
        "a?c": (["abc", "a-c"], ["ac", "abbc"]),
        "x[0-2]": (["x0", "x2"], ["x3", "x"]),
        "x[!0-2]": (["x3"], ["x0"]),
        "a\\*": (["a*"], ["ab"]),
        "a.b": (["a.b"], ["axb"]),
    }
    for pat, (yes, no) in cases.items():
        names = spark.createDataFrame([(name,) for name in yes + no], "name string")
        assert {row.name for row in names.filter(names.name.rlike(glob_to_regex(pat))).collect()} == set(yes), pat
    assert literal_prefix("TRK_FEED:1*") == "TRK_FEED:1"
    assert literal_prefix("*x") == ""


def test_glob_agrees_with_fnmatch_on_the_jvm(spark):
    import fnmatch

    from hypothesis import given, settings
    from hypothesis import strategies as st
    from pyspark.sql import functions as F

    chars = st.sampled_from(["a", "b", ":", "1", ".", "+", "(", "^", "$"])
    pieces = st.one_of(chars, st.just("*"), st.just("?"), st.just("[ab]"), st.just("[!a]"), st.just("[0-9]"))
    patterns = st.lists(pieces, min_size=1, max_size=5).map("".join)
    names = st.lists(st.text(st.sampled_from(["a", "b", ":", "1", ".", "+", "(", "^", "$", "7"]), max_size=6),
                     min_size=1, max_size=20)

    @settings(max_examples=20, deadline=None)
    @given(patterns, names)
    def check(pattern, batch):
        df = spark.createDataFrame([(n,) for n in batch], "list_key string")
        got = [r.m for r in df.select(F.col("list_key").rlike(glob_to_regex(pattern)).alias("m")).collect()]
        assert got == [fnmatch.fnmatchcase(n, pattern) for n in batch], pattern

    check()
