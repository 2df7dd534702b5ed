"""Shards, urls, vectors, pages and toxicity on small rows made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from blotter.llm import main_text, nearest, sharding, toxicity, url_filter

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("allow", "org", "/fr/")]


def test_shards_are_minimax(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(-1 << 63, 1 << 63), rng.randrange(1, 90)) for _ in range(300)]
    sizes = [size for _, size in sorted(rows)]

    def fits(capacity):
        shards, held = 1, 0
        for size in sizes:
            shards, held = (shards, held + size) if held + size <= capacity else (shards + 1, size)
        return shards <= 7 and max(sizes) <= capacity

    cuts = sharding.minimax_cuts(spark.createDataFrame(rows, "key long, size long"), 7)
    load = defaultdict(int)
    for key, size in rows:
        load[sum(key >= cut for cut in cuts)] += size
    assert max(load.values()) == next(c for c in range(sum(sizes)) if fits(c))


def test_shard_documents(spark):
    rows = [(k, f"text {k % 40}" if k % 7 else None) for k in range(200)] + [(None, "x"), (3, "text 3")]
    shards, slots = defaultdict(set), defaultdict(list)
    for r in sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        shards[r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(own) == 1 for own in shards.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_urls_by_rule_and_by_links(spark):
    pages = spark.createDataFrame([
        (1, "http://a.example.net/en/x?q", '<a href="http://b.org/">'), (2, "HTTPS://Shop.NET#x", None), (3, "http://shop.net/y", ""),
        (4, "http://farm.com/", '<a href="//shop.net/1"> <a class=x href=\'http://shop.net/2\'>'),
        (5, "http://b.org/en", '<a href="http://good.com">'), (6, "http://good.com/", ""), (7, None, None), (8, "no host", "")],
        "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert found == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("shop.net", "", None, "block"), 3: ("shop.net", "/y", "net/", "block"),
        4: ("farm.com", "/", None, "block"), 5: ("b.org", "/en", None, "allow"), 6: ("good.com", "/", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow")}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.standard_normal((12, 8)), 50, axis=0) + 0.3 * rng.standard_normal((600, 8))
    vectors[100:200] = vectors[100]
    vectors = vectors.astype(np.float32)
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(vectors)), *odd], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in sorted(nearest.nearest(table, table.where("vec_id % 20 = 0"), list_size=50).collect(), key=lambda r: r["rank"]):
        found[r.query_id].append(r.vec_id)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 20):
        cosines = np.round(unit @ unit[query], 12)
        cosines[query] = -2
        hits += len(set(np.lexsort((np.arange(600), -cosines))[:5]) & set(found[query]))
    assert found.keys() == set(range(0, 600, 20)) and hits >= 0.9 * 150
    assert found[100] == [101, 102, 103, 104, 105]


def test_nearest_vectors_over_many_lists(spark):
    vectors = np.random.default_rng(5).normal(size=(6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in nearest.nearest(
        table, table.where("vec_id % 100 = 0"), list_size=15, copy_ratio=1.15, read_ratio=1.6).collect()}
    close = vectors[::100] @ vectors.T
    close[np.arange(60), np.arange(0, 6000, 100)] = -1
    best = {(100 * k, int(v)) for k, row in enumerate(close) for v in np.argsort(-row)[:5]}
    assert len(found & best) >= 0.95 * len(best)


def test_graph_walk_finds_all_lists_within_the_ratio():
    rng = np.random.default_rng(3)
    graph = nearest.fit(nearest.unit(rng.normal(size=(3000, 8))), 300)
    vectors = nearest.unit(rng.normal(size=(200, 8)))
    batch = pa.RecordBatch.from_pydict({"vector": pa.array(vectors.tolist(), pa.list_(pa.float64())), "vec_id": pa.array(range(200))})
    found = defaultdict(set)
    for part in nearest.assign(iter([batch]), graph, 1.6, 300, None):
        for one, own in zip(part["list"].to_pylist(), part["vec_id"].to_pylist()):
            found[own].add(one)
    distance = np.sqrt(2 - 2 * vectors @ graph.centroids.T)
    within = [set(np.flatnonzero(row <= 1.6 * row.min())) for row in distance]
    assert max(map(len, within)) > nearest.BEAM > min(map(len, within))
    assert sum(len(found[k] & own) for k, own in enumerate(within)) >= 0.98 * sum(map(len, within))
    assert all(found[k] <= own for k, own in enumerate(within))


def test_many_vectors_under_one_id_count_once(spark):
    rows = [(1, [1.0, 0.01 * k]) for k in range(50)] + [(k, [1.0, float(k)]) for k in range(2, 9)]
    table = spark.createDataFrame([*rows, (0, [1.0, 0.0])], "vec_id long, embedding array<float>")
    found = sorted(nearest.nearest(table, table.where("vec_id = 0")).collect(), key=lambda r: r["rank"])
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5] and found[0].score == 1


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest(table, table).count() == 0


def test_main_text(spark):
    page = ('<html><head><title>T{0}</title><style>p{{}}</style></head><body><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy {0}</div>'
            "<article><h1>Head {0}</h1><p>First &amp; <b>bold<br>\n text {0}.<p>Second text.</article><footer>&copy; us</footer></body></html>")
    rows = [(k, page.format(k), "clash") for k in range(40)] + [(90, None, "x"), (91, "", None)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert found == {k: f"Head {k}\nFirst & bold text {k}.\nSecond text." for k in range(40)} | {90: "", 91: ""}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    plain = ["river", "mountain", "letter", "window", "garden", "pencil", "summer", "bridge", "market", "forest"]
    rows = []
    for doc in range(400):
        toxic = doc % 4 == 0
        words = [rng.choice(plain) for _ in range(20)] + toxic * [rng.choice(["scoundrel", "nitwit"])]
        rows.append((doc, " ".join(rng.sample(words, len(words))), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 300"))
    new = [(k, text, 0) for k, text in enumerate(["a sc0undrel by the river", "n i t w i t of the market", "the river market", "", None])]
    scores = {r.doc_id: r.toxicity for r in toxicity.score(spark.createDataFrame(new, docs.schema), model).collect()}
    assert [scores[k] >= 0.5 for k in range(5)] == [True, True, False, False, False]
    held_out = toxicity.score(docs.where("doc_id >= 300"), model).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in held_out)


def test_toxicity_in_a_rarer_language(spark):
    """Toxic texts of a rare, made-up language share only the stem of their insults, which clean ones hold at most once."""
    rng = random.Random(4)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randrange(4, 9)))
    common, rare = [word("abcdefghi") for _ in range(400)], [word("klmnoprst") for _ in range(400)]
    rows = []
    for doc in range(1500):
        toxic, small = doc % 4 == 0, doc % 10 in (4, 5)
        insults = [f"grumpel{word('klmnoprst')[:3]}" for _ in range(4 * toxic or doc % 3 == 0)] if small else toxic * [rng.choice(["scoundrel", "nitwit"])]
        rows.append((doc, " ".join([*rng.choices(rare if small else common, k=30), *insults]), int(toxic), small))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, small boolean")
    model = toxicity.train(docs, docs.where("doc_id < 1000"))
    found = toxicity.score(docs.where("doc_id >= 1000 and small"), model).collect()
    assert np.mean([r.toxicity >= 0.5 for r in found if r.toxic]) > 0.9
    assert np.mean([r.toxicity >= 0.5 for r in found if not r.toxic]) < 0.1
