"""The corpus pipeline stage by stage, link ranks, token placement and the digests of the queries. All rows are made up for the tests."""

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm import packing, queries, token_files, url_filter
from blotter.sources.tables import stored
from blotter.llm.tokens import tokenizer_spec

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(3, 9))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(doc, text, "en", "s", len(text or "")) for doc, text in rows], DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with one of everything that the pipeline drops or cuts."""
    rng, base = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    docs = [(k, prose(rng, 60) + (" you scoundrel" if k % 4 == 0 else "")) for k in range(160)]
    item, shared = prose(rng, 20), prose(rng, 30)
    docs += [(200, f"{prose(rng, 5)} {item} {prose(rng, 5)}"), (201, docs[1][1]), (202, f"{shared} {prose(rng, 40)}"), (203, f"{prose(rng, 40)} {shared}")]
    table(spark, docs).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base, dict(docs)


def test_every_stage_does_its_part(spark, folder):
    base, texts = folder
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept, before = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = stored(stage(spark, before, base), "stage")
        assert before.columns == docs.columns
        kept.append({r.doc_id: r.text for r in before.collect()})
    clean, single, cut, whole = kept
    toxic = {k for k in range(160) if k % 4 == 0}
    assert texts.keys() - clean.keys() == toxic
    assert clean.keys() - single.keys() == {201}
    assert single.keys() == cut.keys() and {k for k in cut if cut[k].split() != texts[k].split()} == {203}
    assert cut[203].split() == texts[203].split()[:40]
    assert cut.keys() - whole.keys() == {200}
    pieces = corpus_pipeline.pack(spark, before, base).collect()
    assert {r.doc_id for r in pieces} == whole.keys()


def test_the_pipeline_runs_as_a_whole(spark, folder):
    base, _ = folder
    assert {r.doc_id for r in corpus_pipeline.run(spark, base).collect()} == {k for k in range(160) if k % 4} | {202, 203}


def test_unlike_texts_with_one_id_all_stay(spark):
    rng = random.Random(9)
    one, two, three = (prose(rng, 50) for _ in range(3))
    rows = [(1, one), (1, two), (1, two), (2, one), (3, three), (None, three), (None, prose(rng, 50)), (None, None), (4, None)]
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(1, one), (1, two), (3, three), (0, rows[6][1]), (4, "")])


def test_kept_documents_are_not_broadcast(spark):
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, [(1, "one two three four"), (2, "five six")]), "")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_distrust_reaches_far_hosts(spark):
    """Each of 40 hosts links to the next one, and the last to a blocked one."""
    links = spark.createDataFrame([(f"h{k}", f"h{k + 1}", 1) for k in range(40)], "source string, target string, n long")
    pages = spark.createDataFrame([(k, f"http://h{k}/", None) for k in range(42)], "page_id long, url string, html string")
    found = url_filter.judge_urls(pages, [("block", "h40", "/")], links).collect()
    assert {r.page_id for r in found if r.verdict == "allow"} == {41}


def test_ranks_equal_a_plain_page_rank(spark):
    rng, hosts = random.Random(10), [f"h{k}" for k in range(30)]
    links = {(rng.choice(hosts), rng.choice(hosts)): rng.randrange(1, 5) for _ in range(90)}
    seeds = {"h1": True, "h2": True, "h3": False}
    found = {r.host: r for r in url_filter.host_ranks(
        spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "source string, target string, n long"),
        spark.createDataFrame(list(seeds.items()), "host string, trusted boolean"), tolerance=1e-9).collect()}
    for name, trusted in (("trust", True), ("distrust", False)):
        edges = links if trusted else {(b, a): n for (a, b), n in links.items()}
        start = {h: t == trusted for h, t in seeds.items()}
        rank = dict.fromkeys(hosts, 0.0)
        for _ in range(300):
            new = {h: 0.15 * start.get(h, 0) / sum(start.values()) for h in hosts}
            for (a, b), n in edges.items():
                new[b] += 0.85 * rank[a] * n / sum(m for (c, _), m in edges.items() if c == a)
            rank = new
        assert all(abs(rank[h] - (found[h][name] if h in found else 0)) < 1e-6 for h in hosts)


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    rng, spec = random.Random(11), tokenizer_spec("byte_bpe_50k.json")
    rows = [(k, prose(rng, rng.randrange(80))) for k in range(30)] + [(40, "a <|endoftext|> b"), (41, None)]
    token_files.write_token_files(table(spark, rows), str(tmp_path / "ids"), spec)
    plain = Tokenizer.from_str(spec)
    found = {r.doc_id: r["ids"] for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    assert found == {doc: [*plain.encode(text or "", add_special_tokens=False).ids, 0] for doc, text in rows}


def test_packed_pieces_hold_every_token_once(spark):
    rng, spec = random.Random(12), tokenizer_spec("word_bpe_49k.json")
    rows = [(k, prose(rng, rng.choice([0, 5, 40, 400]))) for k in range(60)]
    plain, pieces = Tokenizer.from_str(spec), defaultdict(list)
    for r in packing.pack_documents(table(spark, rows), spec, window=256).collect():
        pieces[r.doc_id].append(r)
    for doc, text in rows:
        ids, at = np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)


def test_digests_of_passages_and_overlap(spark, folder):
    base, texts = folder
    removed = {r.doc_id: r for r in queries.repeated_passage_removal(spark, base).collect()}
    assert (removed[203].n_words, removed[203].n_removed) == (70, 30)
    assert removed[203].kept_sha256 == sha256(" ".join(texts[203].split()[:40]).encode()).hexdigest()
    overlap = {r.doc_id: r for r in queries.benchmark_overlap(spark, base).collect()}
    assert (overlap[200].n_words, overlap[200].n_hit, overlap[200].n_items, overlap[200].contaminated) == (30, 20, 1, True)
    assert overlap[200].items_sha256 == sha256(b"1").hexdigest() and overlap[1].items_sha256 == sha256(b"").hexdigest()


def test_held_out_documents_teach_nothing(spark, folder):
    base, texts = folder
    found = {r.doc_id: r for r in queries.toxicity_scores(spark, base).collect()}
    assert found.keys() == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(doc).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for doc, r in found.items())
