"""Benchmark passages inside documents, found by one scan with an Aho-Corasick automaton.

The automaton reads words, not characters: benchmark words are numbered, all others are 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
# Words of one automaton; a larger benchmark is read by several automata, one after another.
AUTOMATON_WORDS = 100_000
# Words are digits, a-z and everything beyond ASCII, after A-Z is lower-cased.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "n_words long, spans array<struct<word:int,words:int,start:int,end:int>>, items array<long>"
SPAN = pa.struct([("word", pa.int32()), ("words", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])


def windows(words: list[bytes], window: int) -> list[tuple[bytes, ...]]:
    """Runs of ``window`` words; a shorter item is one run, an empty one none."""
    return [tuple(words[k:k + window]) for k in range(max(1, len(words) - window + 1))] if words else []


def automaton(items: list[tuple[int | None, list[bytes]]], window: int) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    number: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[int | None]] = {}
    for item, words in items:
        for run in windows(words, window):
            owners.setdefault(tuple(number.setdefault(w, len(number) + 1) for w in run), set()).add(item)
    machine = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for run, own in owners.items():
        machine.add_word(run, (len(run), own))
    machine.make_automaton()
    return number, machine


def scan(batches: Iterator[pa.RecordBatch], items: list[tuple[int | None, list[bytes]]], window: int) -> Iterator[pa.RecordBatch]:
    number, machine = automaton(items, window)
    for batch in batches:
        counts, spans, found = [], [], []
        for text, spans_before, items_before in zip(batch["text"], batch["spans"].to_pylist(), batch["items"].to_pylist()):
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(PLAIN).split()
            counts.append(len(words))
            hits = [(s["word"], s["word"] + s["words"]) for s in spans_before]
            own = set(items_before)
            if machine.kind == ahocorasick.AHOCORASICK:
                for last, (size, owners) in machine.iter(tuple([number.get(w, 0) for w in words])):
                    hits.append((last + 1 - size, last + 1))
                    own |= owners
            merged: list[list[int]] = []
            for a, b in sorted(hits):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            at = [m.span() for m in WORD.finditer(text.as_py())] if merged else []
            spans.append([{"word": a, "words": b - a, "start": at[a][0], "end": at[b - 1][1]} for a, b in merged])
            found.append(sorted(own - {None}))
        keep = [c for c in batch.schema.names if c not in ("n_words", "spans", "items")]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in keep), pa.array(counts, pa.int64()), pa.array(spans, pa.list_(SPAN)), pa.array(found, pa.list_(pa.int64()))],
            [*keep, "n_words", "spans", "items"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (text, any others) with the benchmark passages in every text.

    A passage is ``window`` consecutive words of one item of ``benchmark`` (item_id, text), or
    a whole shorter item. Adds n_words, n_hit (words inside any passage), spans (merged
    passages by word and by character of the original text), items (ids found, ascending) and
    contaminated: passages hold at least one word in twenty. NULL texts have no words. An item
    without id marks words but isn't listed. Columns of these names are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "spans", "items", "contaminated")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), FOUND])
    out = docs.select("*", F.expr("0L n_words"), F.expr("cast(array() as array<struct<word:int,words:int,start:int,end:int>>) spans"),
                      F.expr("cast(array() as array<long>) items"))
    block, held = [], 0

    def read(out: DataFrame, block: list) -> DataFrame:
        return out.mapInArrow(lambda batches: scan(batches, block, window), schema)

    for item, text in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        words = (text or "").encode().translate(PLAIN).split()
        if block and held + len(words) > AUTOMATON_WORDS:
            out, block, held = read(out, block), [], 0
        block.append((item, words))
        held += len(words)
    return read(out, block).withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])).withColumn(
        "contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
