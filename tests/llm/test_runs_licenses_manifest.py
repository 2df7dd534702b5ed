"""Periodic runs, license statements and row proofs against plain versions. All rows are made up for the tests."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from blotter.llm import licenses, manifest, periodic_runs
from blotter.llm.license_texts import NOTICES, PHRASES
from blotter.llm.queries import looped_passages


def plain_runs(words):
    """(start, length, period) by comparing all words at all distances."""
    found, seen = [], set()
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            run = (start, i - start + p)
            if i > start and run[1] >= max(24, 3 * p) and run not in seen:
                seen.add(run)
                found.append((*run, p))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def loops(rng, letters, size):
    """Words in which short parts repeat, whole and cut off."""
    words = []
    while len(words) < size:
        part = [f"w{rng.randrange(letters)}" for _ in range(rng.randrange(1, rng.choice([4, 12, 60])))]
        words += part * rng.choice([1, 1, 2, 3, 4, 9]) + part[:rng.randrange(len(part))]
    return words


def test_runs_equal_a_comparison_at_all_distances():
    rng = random.Random(1)
    for _ in range(400):
        words = loops(rng, rng.choice([1, 2, 3, 40]), rng.choice([5, 60, 400]))
        numbers = np.array([int(w[1:]) for w in words], np.uint64)
        assert [tuple(r) for r in periodic_runs.find_runs(numbers).tolist()] == plain_runs(words)


def test_texts_keep_the_first_period_of_every_run(spark):
    rng = random.Random(2)
    texts = [" ".join(loops(rng, 3, n)) for n in (30, 200, 900)]
    rows = [(k, t, "x") for k, t in enumerate([*texts, texts[0], "a " * 23, "a " * 24, "a  b\n\tc", "", None])] + [(None, texts[1], None)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(found) == len(rows)
    for row, (_, text, _) in zip(sorted(found, key=lambda r: (r.doc_id is None, r.doc_id)), rows):
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        assert row.text == (None if text is None else " ".join(w for k, w in enumerate(words) if k not in gone))


def test_the_most_repeated_run_is_reported(spark):
    text = " ".join(["a", "b"] * 13 + ["x"] + ["c"] * 26 + ["y"] + ["d"] * 26)
    rows = looped_passages(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    one, none = sorted(rows, key=lambda r: r.doc_id)
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 27, 26, 1, 26000)
    assert one.runs_sha256 == sha256(b"0,26,2\n27,26,1\n54,26,1\n").hexdigest()
    assert one.collapsed_sha256 == sha256(b"a b x c y d").hexdigest()
    assert (none.n_runs, none.start, none.runs_sha256, none.collapsed_sha256) == (0, None, *[sha256(b"").hexdigest()] * 2)


def test_licenses(spark):
    notice = NOTICES["mit permission"][1]
    changed = notice.replace("free of charge", "free of any charge").replace("sublicense", "")
    filler = "something else entirely stands here "
    rows = [(1, "Released under the MIT-License; mit license!"), (2, f"{filler * 3}{changed} {filler}"), (3, notice[:200]), (4, "CC BY-NC 4.0"),
            (5, "the license of MIT"), (6, ""), (7, None), (None, "GNU General Public License"), (9, "MIT License"), (9, "MIT License"), (9, "MIT")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_words) for r in found) == Counter(
        (doc, len(re.findall("[a-z0-9]+", (text or "").lower()))) for doc, text in rows)
    spans = {r.doc_id: sorted((s.template, s.first_word, s.last_word) for s in r.spans) for r in found if r.doc_id != 9}
    assert spans == {1: [("mit license", 3, 4), ("mit license", 5, 6)], 2: [("mit permission", 15, 15 + len(re.findall(r"\w+", changed)) - 1)],
                     3: [], 4: [("cc by nc", 0, 4)], 5: [], 6: [], 7: [], None: [("general public license", 1, 3)]}
    assert 0 < next(r.score for r in found if r.doc_id == 3) < 0.8
    assert sorted(len(r.spans) for r in found if r.doc_id == 9) == [0, 1, 1]


def test_license_phrases_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    words = "mit license apache general public gpl".split()
    rows = [(k, " ".join(rng.choice(words) for _ in range(rng.randrange(60)))) for k in range(40)]
    expected = {(k, m.start()) for k, text in rows for phrase in PHRASES for m in re.finditer(rf"(?<!\w){phrase}(?!\w)", text)}
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), PHRASES).collect()
    texts = dict(rows)
    assert {(r.doc_id, len(" ".join(texts[r.doc_id].split()[:s.first_word])) + (s.first_word > 0)) for r in found for s in r.spans} == expected


def plain_proofs(rows, now):
    """Every level of every tree in memory."""
    def digest(*parts):
        return sha256("".join(parts).encode()).hexdigest()

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    def tree(level):
        levels = [level]
        while len(levels[-1]) > 1:
            levels.append([digest(*levels[-1][k:k + 16]) for k in range(0, len(levels[-1]), 16)])
        return levels

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    order = {s: sorted((k for k, r in enumerate(rows) if r[1] == s), key=lambda k: (rows[k][0] is not None, rows[k][0] or 0, leaf(rows[k]))) for s in sources}
    trees = {s: tree([leaf(rows[k]) for k in order[s]]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    for rank, s in enumerate(sources):
        for place, k in enumerate(order[s]):
            proof, folded = [], leaf(now[k])
            for levels, at in ((trees[s], place), (top, rank)):
                for level in levels[:-1]:
                    run, own = level[at // 16 * 16:at // 16 * 16 + 16], at % 16
                    proof += run[:own] + run[own + 1:]
                    folded = digest(*run[:own], folded, *run[own + 1:])
                    at //= 16
            root = top[-1][0]
            yield rows[k][0], leaf(rows[k]), trees[s][-1][0], root, digest(*proof), folded, folded == root


@pytest.mark.parametrize("sizes", [[1], [2, 1], [300, 17, 16, 1, *[1] * 20]])
def test_row_proofs(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "PART_ROWS", 37)
    monkeypatch.setattr(manifest, "RISE", 1)
    rows = [(k, f"é{s}" if s else None, "en", s, f"Text {k}") for s, size in enumerate(sizes) for k in range(size)]
    if len(sizes) > 2:
        rows += [(None, "é1", None, None, None)] * 3 + [(5, "é1", "de", 1, ""), (5, "é1", "de", 1, "x")]
    docs = spark.createDataFrame([(*r, r[4] and r[4].lower() if k % 3 else r[4], "clash") for k, r in enumerate(rows)],
                                 "doc_id long, source string, lang string, n_chars long, text string, today string, hash string")
    now = [(*r[:4], r[4] and r[4].lower() if k % 3 else r[4]) for k, r in enumerate(rows)]
    found = manifest.prove_rows(docs, {"text": "today"}).collect()
    assert Counter(map(tuple, found)) == Counter(plain_proofs(rows, now))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.prove_rows(docs).count() == 0
    assert licenses.find_licenses(docs).count() == 0
    assert periodic_runs.collapse_runs(docs).count() == 0
