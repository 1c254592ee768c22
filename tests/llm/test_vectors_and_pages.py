"""Vector links, exact product search, link components and page verdicts on small rows."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from requeue.llm import graph, nearest_products, url_models, vector_links

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors(seed: int, rows: int = 120) -> np.ndarray:
    random = np.random.default_rng(seed)
    base = random.normal(size=(rows // 4, 8))
    return np.concatenate([base, base, base + 0.1 * random.normal(size=base.shape), random.normal(size=base.shape)]).astype(np.float32)


def test_links_match_brute_force(spark):
    data = _vectors(1)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(data)]
    odd = [(500, None, 1), (501, [0.0] * 8, 1), (502, [float("nan")] * 8, 1), (503, data[0].tolist(), None), (504, [None] * 8, 0), (505, [], 0)]
    found = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows + odd, SCHEMA), tile=16).collect()}
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(data))[:, None] % 2 == np.arange(len(data)) % 2)
    np.fill_diagonal(linked, False)
    assert linked.any()
    assert [found[i].n_links for i in range(len(data))] == linked.sum(axis=1).tolist()
    group = np.arange(len(data))
    for _ in data:
        group = np.array([min([group[i], *group[linked[i]]]) for i in range(len(data))])
    assert [found[i].component_id for i in range(len(data))] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(500, 506))


def test_products_match_brute_force_with_ties(spark):
    data = np.floor(_vectors(2).astype(float) * 4).astype(int)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + [(900, None)], "vec_id long, vector array<long>")
    found = nearest_products.highest_products(rows.where("vec_id % 10 = 0"), rows, k=5, block_rows=32, block_queries=4)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    for q in range(0, len(data), 10):
        order = sorted((-int(data[q] @ v), i) for i, v in enumerate(data) if i != q)[:5]
        assert [got[q, rank] for rank in range(1, 6)] == [(i, -s) for s, i in order]


def test_empty_vectors_meet_only_each_other(spark):
    rows = spark.createDataFrame([(1, []), (2, []), (3, [1, 2]), (4, [3, 4])], "vec_id long, vector array<long>")
    found = {(r.query_id, r.vec_id, r.score) for r in nearest_products.highest_products(rows, rows).collect()}
    assert found == {(1, 2, 0), (2, 1, 0), (3, 4, 11), (4, 3, 11)}
    assert nearest_products.highest_products(rows.limit(0), rows.limit(0)).count() == 0


def test_products_of_wide_codes_are_exact():
    codes = np.full((2, 5000), 127, np.int8)
    codes[1, ::2] -= 1
    assert (vector_links.whole_products(codes, codes) == codes.astype(int) @ codes.astype(int).T).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = graph.components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert len(found) == 41 + 60
    assert all(r.component == (0 if r.node <= 40 else 100) for r in found)


def test_page_verdicts(spark):
    urls = {
        "https://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://b.net/de#top": ("b.net", "/de", "net/", "block"),
        "http://b.net": ("b.net", "", None, None),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, None),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_models.judge(pages).select("row.page_id", F.col("host"), "path", "rule", "verdict").collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule, verdict = list(urls.values())[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict == (verdict or row.verdict)


def test_models_tell_unknown_pages_apart(spark):
    urls = [f"http://news{i}.example.net/en/story{i}" for i in range(40)] + [f"http://casino{i}.net/win{i}" for i in range(40)]
    urls += ["http://news77.example.org/en/story5", "http://casino99.org/win7"]
    rows = url_models.judge(spark.createDataFrame([(u,) for u in urls], "url string")).where("rule is null").collect()
    assert {row.host: row.verdict for row in rows} == {"news77.example.org": "allow", "casino99.org": "block"}


def test_models_tell_queries_and_fragments_apart(spark):
    urls = [f"http://a{i}.example.net/en/?story={i}" for i in range(40)] + [f"http://a{i}.net/en/#casino{i}" for i in range(40)]
    urls += ["http://a7.org/en/?story=5", "http://a7.org/en/#casino5"]
    rows = url_models.judge(spark.createDataFrame([(u,) for u in urls], "url string")).where("rule is null").collect()
    assert {row.row.url: (row.path, row.verdict) for row in rows} == {urls[-2]: ("/en/", "allow"), urls[-1]: ("/en/", "block")}


def test_ratios_match_a_plain_model(spark):
    # The last address teaches nothing, and the first one stands twice.
    taught = {f"a{i}.example.net/en/{i * i}": "allow" for i in range(9)} | {f"b{i}.net/?x={i}": "block" for i in range(7)}
    urls = [f"http://{address}" for address in (*taught, "c.org/en/9?x", next(iter(taught)))]
    order, seen = url_models.ORDER, {"allow": Counter(), "block": Counter()}
    windows = lambda address: [(url_models.START * order + address)[i : i + order + 1] for i in range(len(address))]
    for address, verdict in taught.items():
        for window in windows(address):
            # Every ending of the window, and the same without its last character.
            seen[verdict].update((window[i:], True) for i in range(order + 1))
            seen[verdict].update((window[i:-1], False) for i in range(order + 1))

    @cache
    def chance(verdict: str, stretch: str) -> float:
        if not stretch:
            return 1 / url_models.CHARACTERS
        count, total = seen[verdict][stretch, True], seen[verdict][stretch[:-1], False]
        return (count + url_models.PRIOR * chance(verdict, stretch[1:])) / (total + url_models.PRIOR)

    rows = url_models.judge(spark.createDataFrame([(u,) for u in urls], "url string")).select("row.url", "ratio").collect()
    assert len(rows) == len(urls)
    for row in rows:
        ratios = [math.log(chance("allow", w) / chance("block", w)) for w in windows(row.url.removeprefix("http://"))]
        assert row.ratio == pytest.approx(sum(ratios) / len(ratios))
