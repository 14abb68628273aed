"""Boilerplate lines against counting them per site in plain Python."""

import random
from collections import defaultdict

from ingestkit.llm.lines import drop_boilerplate


def expected(rows, ratio, least):
    pages, on = defaultdict(int), defaultdict(int)
    for _, site, text in rows:
        pages[site] += 1
        for line in {x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")}:
            on[site, line] += 1
    for doc, site, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (on[site, x] >= least and on[site, x] > ratio * pages[site])]
        yield doc, None if text is None else "\n".join(kept), len(lines) - len(kept)


def test_lines_above_the_ratio_go(spark):
    sites = ["a", "b", "", None]
    rows = [
        (i, sites[i % 4], f"menu\nbody {i}\n\n{'rare' if i % 40 == 0 else 'own'} {i if i % 40 else ''}\nmenu")
        for i in range(400)
    ]
    rows += [(400, "a", None), (401, "a", ""), (402, "a", "menu"), (403, "z", "menu\nalone"), (404, "b", "x" * 200_000)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, source string, text string, n_dropped_lines int")
    out = drop_boilerplate(docs, max_ratio=0.1, min_pages=10)
    assert out.columns == ["doc_id", "source", "text", "n_dropped_lines"]
    assert sorted((r.doc_id, r.text, r.n_dropped_lines) for r in out.collect() if r.text is not None) == sorted(
        x for x in expected(rows, 0.1, 10) if x[1] is not None
    )
    assert out.filter("text is null and n_dropped_lines = 0").count() == 1
    assert drop_boilerplate(docs.limit(0)).count() == 0


def made_up(rng, words):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def test_a_line_on_a_few_pages_in_a_hundred_goes(spark):
    # Made-up pages: 3 % of the large site and most of the small one share a line.
    rng = random.Random(3)
    own = {i: f"{made_up(rng, 8)}\n{made_up(rng, 30)}" for i in range(406)}
    rows = [(i, "large", f"menu\n{own[i]}" if i % 33 == 0 else own[i]) for i in range(400)]
    rows += [(i, "small", f"menu\n{own[i]}" if i > 401 else own[i]) for i in range(400, 406)]
    out = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.doc_id: r.text for r in out} == own


def test_copies_keep_their_lines(spark):
    # Made-up pages: a third of the site is one text, another third near copies of a second.
    rng = random.Random(4)
    page = [made_up(rng, 25) for _ in range(6)]
    copied = "\n".join(made_up(rng, 25) for _ in range(6))
    own = [copied] * 100
    for i in range(100):
        words = "\n".join(page).split(" ")
        for at in rng.sample(range(len(words)), 3):
            words[at] = f"edit{i}"
        own.append(" ".join(words))
    own += ["\n".join([*page, f"seen {i} times"]) for i in range(20)]
    own += [f"{made_up(rng, 25)}\n{made_up(rng, 25)}" for _ in range(100)]
    rows = [(i, "a", f"menu\n{text}") for i, text in enumerate(own)]
    out = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.doc_id: r.text for r in out} == dict(enumerate(own))


def test_pages_of_mostly_shared_lines_lose_them(spark):
    # Made-up pages: 20 menu lines and hardly a word of their own.
    rng = random.Random(6)
    menu = [made_up(rng, 10) for _ in range(20)]
    own = {i: f"own {i} {made_up(rng, 1)}" for i in range(200)}
    rows = [(i, "a", "\n".join([*menu, text])) for i, text in own.items()]
    out = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.doc_id: r.text for r in out} == own
