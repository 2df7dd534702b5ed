"""The main text of web pages, chosen block by block by a recurrent labeller.

A page is a sequence of text blocks. Each has a vector of its tag path (tags, classes and ids
of all open elements) and one of its hashed words; a bidirectional LSTM reads the whole
sequence and keeps or drops every block.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import text_slices, word_hashes, word_spans
from .lstm import Labeller, classify, train

SAMPLE = 200
LONGEST = 200_000
VARIANTS = 2
PATH_SIZE, WORD_SIZE = 96, 24

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?][^>]*>""", re.S | re.I)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base col embed hr input link meta param source track".split())
# An element of the key is closed by the start of any of these.
CLOSED_BY = {"li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}

# Where main text and everything else usually stand, as tags and names; for training pages.
CONTENT = ["article", "main", "div content", "div post", "div entry-content", "section story", "div article-body", "main article"]
OTHER = ["nav", "nav menu", "ul menu", "header", "footer", "div footer", "aside", "div sidebar", "div ad", "div ads", "div advert", "div banner",
         "div notice", "div cookie-notice", "form", "form search", "div comments", "section comments", "div comment", "ul comment-list",
         "div related", "div share", "div social", "div newsletter", "div breadcrumb", "head title"]
LEAVES = ["p", "p", "p", "h1", "h2", "h3", "ul li", "ol li", "blockquote p", "table tr td", "div"]
KEPT, DROPPED = {"article", "main"}, {w for place in OTHER for w in place.split()} - {"div", "ul", "section"}

Block = tuple[tuple[str, ...], str, float]


def blocks(page: str) -> list[Block]:
    """Tag path, text and share of linked text of every block, in page order."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            out.append((tuple(name for _, names in stack for name in names), text, min(1.0, linked / len(text))))
        parts, linked = [], 0

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(html.unescape(page[at:tag.start()]))
            linked += len(parts[-1]) * in_link
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            in_link = not tag[2] if name == "a" else in_link
            if name == "br":
                parts.append(" ")
            continue
        close()
        in_link = False
        if tag[2]:
            depth = next((k for k in reversed(range(len(stack))) if stack[k][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in EMPTY:
            if stack and (stack[-1][0] == "p" or name in CLOSED_BY.get(stack[-1][0], ())):
                stack.pop()
            named = " ".join(a or b or c for a, b, c in NAMES.findall(tag[4])) if "=" in tag[4] else ""
            stack.append((name, (name, *named.lower().split())))
    parts.append(html.unescape(page[at:]))
    close()
    return out


@lru_cache(maxsize=4096)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Counts of hashed names, whole and by their parts (cookie-notice is also cookie and notice)."""
    out = np.zeros(PATH_SIZE, np.float32)
    for name in path:
        for part in {name, *re.split(r"[^a-z]+", name)} - {""}:
            out[zlib.crc32(part.encode()) % PATH_SIZE] += 1
    return np.minimum(out, 2)


def vectors(pages: list[list[Block]]) -> list[np.ndarray]:
    """One row for each block: its path, its words, its length and its share of links."""
    flat = [block for page in pages for block in page]
    words = np.zeros((len(flat), WORD_SIZE), np.float32)
    for row, end, data, offsets in text_slices(pa.array([text for _, text, _ in flat], pa.string())):
        starts, ends, first = word_spans(data, offsets)
        bucket = (word_hashes(data, starts, ends) % np.uint64(WORD_SIZE)).astype(np.int64)
        block = np.repeat(np.arange(end - row), np.diff(first))
        words[row:end] = np.bincount(block * WORD_SIZE + bucket, minlength=(end - row) * WORD_SIZE).reshape(-1, WORD_SIZE)
    counts = words.sum(axis=1, keepdims=True)
    rest = np.array([[len(text), share] for _, text, share in flat], np.float32).reshape(-1, 2)
    path = np.stack([path_vector(path) for path, _, _ in flat]) if flat else np.zeros((0, PATH_SIZE), np.float32)
    whole = np.concatenate([path, words / np.maximum(counts, 1), np.log1p(rest[:, :1]) / 8, rest[:, 1:]], axis=1)
    return np.split(whole, np.cumsum([len(page) for page in pages])[:-1])


def variant(page: list[Block], texts: list[Block], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """A training page: the blocks of one page dealt to usual places of main text and of everything else."""
    pick = lambda options: options[rng.integers(len(options))]
    outer = ("html", "body", *(["div"] * rng.integers(3)))
    content = (*outer, *pick(CONTENT).split())
    out: list[tuple[Block, bool]] = []

    def other(inside: tuple[str, ...]) -> None:
        place = (*inside, *pick(OTHER).split())
        for _ in range(rng.integers(1, 5)):
            _, text, share = pick(texts)
            out.append((((*place, *(pick(LEAVES).split() * rng.integers(2))), text, share), False))

    for _ in range(rng.integers(4)):
        other(outer)
    for _, text, share in page:
        out.append((((*content, *pick(LEAVES).split()), text, share), True))
        if rng.random() < 0.08:
            other(content)
    for _ in range(rng.integers(4)):
        other(outer)
    return [block for block, _ in out], [kept for _, kept in out]


def fit(pages: list[str], seed: int = 0) -> Labeller | None:
    """Train on pages whose own tags name the main text, and on variants of them that use other places."""
    parsed = [own for own in map(blocks, pages) if own]
    texts = [block for page in parsed for block in page]
    rng, sequences, labels = np.random.default_rng(seed), [], []
    for page in parsed:
        kept = [bool(KEPT & {*path}) and not DROPPED & {*path} for path, _, _ in page]
        if any(kept):
            sequences.append(page)
            labels.append(kept)
        for _ in range(VARIANTS):
            made, own = variant([block for block, keep in zip(page, kept) if keep] or page, texts, rng)
            sequences.append(made)
            labels.append(own)
    return train(vectors(sequences), [np.array(own, np.float32) for own in labels], seed=seed) if sequences else None


def extract(batches: Iterator[pa.RecordBatch], model: Labeller | None) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch = whole.slice(at, 512)
            pages = [blocks(page or "") for page in batch["html"].to_pylist()]
            kept = classify(model, vectors(pages)) if model else [[]] * len(pages)
            texts = ["\n".join(text for (_, text, _), keep in zip(page, own) if keep) for page, own in zip(pages, kept)]
            names = [name for name in batch.schema.names if name != "html"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(texts, pa.string())], [*names, "text"])


def main_text(pages: DataFrame, sample: int = SAMPLE, longest: int = LONGEST) -> DataFrame:
    """``pages`` (page_id, html, any others) with ``text``, the page's main text, in place of html.

    Character references are decoded, white space within a block becomes one blank, blocks are
    joined by line ends. The labeller is trained first, on at most ``sample`` pages chosen by
    hash, of each at most its first ``longest`` characters; it then reads all pages whole. NULL and empty pages have an empty text; a column named text is replaced.
    """
    pages = pages.drop("text")
    chosen = pages.where("length(html) > 0").select("page_id", F.left("html", F.lit(longest)).alias("html")).orderBy(F.xxhash64("page_id"), "html").limit(sample)
    model = fit([row.html for row in chosen.toLocalIterator()])
    kept = [f for f in pages.schema.fields if f.name != "html"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string"])
    return pages.mapInArrow(lambda batches: extract(batches, model), schema)
