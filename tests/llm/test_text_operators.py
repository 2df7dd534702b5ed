"""Operators on texts against plain versions of their rules. All rows are made up for the tests."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import components, contamination, fingerprints, packing, repeated_passages, simple8b, token_files
from blotter.llm.tokens import encode, pieces, tokenizer_spec
from blotter.sources.tables import stored

SCHEMA = "doc_id long, text string, n_words string"


@pytest.fixture(scope="module")
def rows():
    """Shared passages, copies, repeated rows, odd white space, NULLs, empty and long texts."""
    rng = random.Random(3)
    line = lambda n: [rng.choice("The of and to ité naïve x7 ONE two, three. 中".split()) + str(rng.randrange(60)) for _ in range(n)]
    shared = [line(30) for _ in range(3)]
    out = []
    for doc in range(40):
        words = line(rng.randrange(30)) + rng.choice(shared) + line(rng.randrange(30))
        out.append((doc, rng.choice([" ", "\n", "  ", "\t"]).join(words), "clash"))
    return [*out, out[5], out[6], (50, out[7][1], None), (51, None, None), (52, "", None), (53, " \n", None), (None, out[8][1], None),
            (54, " ".join(line(5000) * 2), None), (55, "one two", None), (56, "one two", None)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(spark, rows):
    first, expected = {}, []
    order = lambda doc: -1 if doc is None else doc
    for doc, text, _ in rows:
        words = words_of(text)
        for s in range(len(words) - 19):
            run = tuple(words[s:s + 20])
            first[run] = min(first.get(run, (1 << 60, 0)), (order(doc), s))
    for doc, text, _ in rows:
        words = words_of(text)
        gone = {k for s in range(len(words) - 19) if first[tuple(words[s:s + 20])] < (order(doc), s) for k in range(s, s + 20)}
        expected.append((doc, len(words), len(gone), tuple(w for k, w in enumerate(words) if k not in gone)))
    found = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, tuple(words_of(r.text))) for r in found) == Counter(expected)


def test_passages_around_a_common_run_are_told_apart(spark):
    """The hashes of these two windows agree in their upper half, and both windows choose the same anchor."""
    line = "This text may be copied and passed on freely as long as this very line stays in it for"
    docs = spark.createDataFrame([(1, f"{line} 20738"), (2, f"{line} 76235"), (3, f"{line} 20738")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeated_passages.drop_repeated_passages(docs).collect()} == {1: 0, 2: 0, 3: 20}


def test_passages_beside_columns_of_any_name(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(1, text, 1, "a", "b"), (2, text, 2, "c", "d")], "doc_id long, text string, places int, _id string, _tag string")
    found = repeated_passages.drop_repeated_passages(docs).collect()
    assert {(r.places, r["_id"], r["_tag"], r.n_removed) for r in found} == {(1, "a", "b", 0), (2, "c", "d", 25)}


def test_near_copy_groups(spark, rows):
    prints = []
    for _, text, _ in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = {p: p for p in prints}
    for _ in prints:
        for a in group:
            group[a] = min(group[b] for b in group if (a ^ b).bit_count() <= 2)
    least = {}
    for (doc, _, _), p in zip(rows, prints):
        if doc is not None:
            least[group[p]] = min(doc, least.get(group[p], doc))
    found = fingerprints.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == Counter(
        (doc, p, least.get(group[p])) for (doc, _, _), p in zip(rows, prints))


def test_anchors_find_every_near_pair(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for value in list(values):
        values |= {value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(4)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = fingerprints.near_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    pairs = {(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert {tuple(r) for r in found} == pairs


def test_fingerprints_at_their_anchors_are_not_broadcast(spark):
    """They take about 30 times the room of the fingerprints, whose table can be small enough for a broadcast."""
    pairs = fingerprints.near_fingerprints(spark.range(10).withColumnRenamed("id", "fingerprint"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_groups_of_near_copies_are_not_broadcast(spark, rows):
    """There are about as many as documents, so they would fill the driver's memory."""
    groups = fingerprints.simhash_groups(spark.createDataFrame(rows, SCHEMA))
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("small", [False, True])
def test_many_edges_are_not_broadcast(spark, small):
    """Their compressed file is far smaller than they are."""
    edges = stored(spark.range(1, 200_001).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b")), "edges")
    hung = components._contract(edges, 200_000, small)
    assert "Broadcast" not in hung._jdf.queryExecution().executedPlan().toString()
    assert hung.count() == 200_000


def test_contamination(spark, rows):
    items = [(1, " ".join(words_of(rows[0][1])[5:40])), (2, "ONE! two"), (3, None), (4, ""), (1, "one-two"), (None, "three4")]
    found = {(r.doc_id, r.text): r for r in contamination.find_contamination(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()}
    whole = found[55, "one two"]
    assert (whole.n_words, whole.n_hit, whole["items"], whole.contaminated) == (2, 2, [1, 2], True)
    assert [(s.start, s.end) for s in whole.spans] == [(0, 7)]
    assert not found[51, None].contaminated and found[51, None].n_words == 0
    assert found[0, rows[0][1]].n_hit >= 35 and 1 in found[0, rows[0][1]]["items"]


def test_contamination_with_several_automata(spark, rows, monkeypatch):
    docs, items = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(k, r[1]) for k, r in enumerate(rows[:6])], "item_id long, text string")
    one = contamination.find_contamination(docs, items).drop("text").collect()
    monkeypatch.setattr(contamination, "AUTOMATON_WORDS", 50)
    assert Counter(map(str, contamination.find_contamination(docs, items).drop("text").collect())) == Counter(map(str, one))


@pytest.mark.parametrize("ids", [[], [0], [5] * 3000, list(range(5000)), [1 << 62, 0, 1 << 63, (1 << 61) + 15, 16, (1 << 60) - 1, 1 << 60, 32] * 333])
def test_simple8b_round_trip(ids):
    assert simple8b.decode(simple8b.encode(np.array(ids, np.uint64))).tolist() == ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name, rows):
    spec = tokenizer_spec(name)
    whole = Tokenizer.from_str(spec)
    odd = ["a \t b", " \n\n x y", "it's  İΩ <|endoftext|>\x00.", "end <|endoftext|> of <|endoftext|>text", "a<s> b</s> <unk><pad>", "été, µ"]
    for text in [*odd, *(r[1] or "" for r in rows)]:
        assert np.frombuffer(encode(pieces(spec), text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_and_packing(spark, rows, tmp_path):
    docs, spec = spark.createDataFrame(rows, SCHEMA), tokenizer_spec("byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), spec, limit=3000)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    at = 0
    for r in found:
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids), zlib.crc32(np.array(r.ids, "<u4"))) and r.ids[-1] == 0
        at += r.n_tokens
    pieces_by_sequence, tokens = defaultdict(list), 0
    for r in packing.pack_documents(docs, spec, window=256).collect():
        pieces_by_sequence[r.sequence_id].append((r.offset, r.length))
        tokens += r.length
    assert tokens == at
    for own in pieces_by_sequence.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.drop_repeated_passages(docs).count() == 0
    assert fingerprints.simhash_groups(docs).count() == 0
    assert contamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert packing.pack_documents(docs, tokenizer_spec("word_bpe_49k.json")).count() == 0
