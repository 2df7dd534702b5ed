"""Token ids of whole texts, encoded by the tokenizers library once per distinct piece of text."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

CACHED_PIECES = 800_000
PIECES = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
BLANK_RUNS = ("  ", "\n\n", " \n", "\n ")
# The zero character is reserved here: it marks cuts.
OTHER_BLANKS = "\x00" + "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
# Letters that stay one character under Unicode composition.
LETTERS = "".join(c for c in map(chr, range(65, 256)) if c.isalpha() and c not in "ªµº")
WORD = re.compile(rf"([ \n]?)([{LETTERS}]+)([.,]?)")


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The JSON of one tokenizer; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Pieces(dict[str, bytes]):
    """Pieces of text with their ids; an unknown piece is encoded when it is looked up.

    A lone word goes straight to the tokenizer's merge model, spelled as its normaliser and
    splitter spell each letter. Anything else takes the tokenizer's whole path.
    """

    def __init__(self, spec: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        # Names of special tokens become their ids wherever they stand, also across cuts.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize
        self.letters = {ord(c): "".join(self.split(c)) for c in LETTERS}
        self.plain_ascii = all(self.letters[ord(c)] == c for c in LETTERS if c.isascii())
        self.blank = "".join(self.split(" a"))[:-1]
        whole = self.split(f" {LETTERS}."), self.split(f"\n{LETTERS},")
        word = LETTERS.translate(self.letters)
        self.lone_words = whole[0] == [self.blank + word, *self.split(".")] and whole[1] == [*self.split("\n"), word, *self.split(",")]

    def split(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        match = WORD.fullmatch(piece) if self.lone_words else None
        if not match:
            code = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        else:
            blank, word, stop = match.groups()
            if stop:
                code = self[piece[:-1]] + self[stop]
            elif blank == "\n":
                code = self[blank] + self[word]
            else:
                spelled = word if self.plain_ascii and word.isascii() else word.translate(self.letters)
                code = array("I", [token.id for token in self.merge(self.blank + spelled if blank else spelled)]).tobytes()
        self[piece] = code
        return code


@lru_cache(maxsize=2)
def pieces(spec: str) -> Pieces:
    """The pieces known to this process; a worker keeps them from task to task."""
    return Pieces(spec)


def encode(known: Pieces, text: str) -> bytes:
    """The text's ids, little-endian unsigned 32-bit.

    No token runs from a word into the blank after it, so a text's ids are those of its pieces
    in order. A text is cut before each blank and line end that stands alone, and before whole
    runs of them otherwise; texts with other white space or with a special token are not cut.
    """
    if any(blank in text for blank in OTHER_BLANKS) or any(name in text for name in known.special):
        parts = [text]
    elif any(run in text for run in BLANK_RUNS):
        parts = PIECES.findall(text)
    else:
        parts = text.replace(" ", "\x00 ").replace("\n", "\x00\n").split("\x00")
    return b"".join(map(known.__getitem__, parts))
