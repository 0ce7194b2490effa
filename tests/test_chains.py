"""Page chains by pointer doubling against a sequential walk."""

import random

from shelfspark.operators.chains import chain_outcomes, resolve_chains, update_chains


def walk(start, nxt):
    seen = []
    url = start
    while url is not None and url in nxt and url not in seen:
        seen.append(url)
        url = nxt[url]
    return seen


def test_cycle_gap_and_stop(spark):
    pages = [("a1", "a2"), ("a2", "a3"), ("a3", None), ("c1", "c2"), ("c2", "c3"), ("c3", "c1"),
             ("g1", "gone"), ("m1", "m2")]
    starts = [(1, "a1"), (2, "c2"), (3, "g1"), (4, "m1"), (5, "absent"), (6, "m2")]
    pages_df = spark.createDataFrame(pages, "url string, next_url string")
    starts_df = spark.createDataFrame(starts, "chain_id int, start_url string")
    stops = spark.createDataFrame([("m2",)], "url string")
    visitable = pages_df.join(stops, "url", "left_anti")
    got = sorted(tuple(r) for r in resolve_chains(starts_df, visitable).collect())
    assert got == [(1, 1, "a1"), (1, 2, "a2"), (1, 3, "a3"), (2, 1, "c2"), (2, 2, "c3"), (2, 3, "c1"),
                   (3, 1, "g1"), (4, 1, "m1")]
    chains = resolve_chains(starts_df, visitable)
    ends = {r["chain_id"]: (r["n_pages"], r["end_reason"], r["last_url"])
            for r in chain_outcomes(starts_df, chains, visitable, stops).collect()}
    assert ends == {
        1: (3, "last_page", "a3"), 2: (3, "cycle", "c2"), 3: (1, "uncaptured", "gone"),
        4: (1, "empty_marker", "m2"), 5: (0, "uncaptured", "absent"), 6: (0, "empty_marker", "m2"),
    }


def test_random_functional_graphs(spark):
    rnd = random.Random(3)
    nodes = [f"p{i}" for i in range(200)]
    nxt = {}
    for n in nodes:
        r = rnd.random()
        nxt[n] = None if r < 0.05 else (f"x{rnd.randint(0, 9)}" if r < 0.1 else rnd.choice(nodes))
    starts = [(i, rnd.choice(nodes)) for i in range(40)]
    pages_df = spark.createDataFrame(list(nxt.items()), "url string, next_url string")
    starts_df = spark.createDataFrame(starts, "chain_id int, start_url string")
    got = sorted(tuple(r) for r in resolve_chains(starts_df, pages_df).collect())
    want = sorted((cid, i + 1, u) for cid, s in starts for i, u in enumerate(walk(s, nxt)))
    assert got == want


def test_updated_chains_equal_a_full_run(spark):
    rnd = random.Random(9)
    names = [f"p{i}" for i in range(120)]

    def link():
        return None if rnd.random() < 0.2 else rnd.choice(names)

    old = {name: link() for name in names[:100]}
    new = {name: link() if rnd.random() < 0.05 else target for name, target in old.items() if rnd.random() > 0.03}
    new |= {name: link() for name in names[100:110]}
    old_starts = [(i, rnd.choice(names)) for i in range(60)]
    starts = [(i, start if rnd.random() < 0.9 else rnd.choice(names)) for i, start in old_starts[5:]] + [(99, "p1"), (98, "nowhere")]

    def table(rows, schema):
        return spark.createDataFrame(list(rows), schema)

    pages, old_pages = (table(links.items(), "url string, next_url string") for links in (new, old))
    chains = resolve_chains(table(old_starts, "chain_id int, start_url string"), old_pages)
    got = update_chains(table(starts, "chain_id int, start_url string"), pages, old_pages, chains).collect()
    assert sorted((r.chain_id, r.page_no, r.url) for r in got) == sorted(
        (chain, i + 1, url) for chain, start in starts for i, url in enumerate(walk(start, new)))
    assert {r.renewed for r in got} == {True, False}
