"""Tokenizing whole texts inside Spark tasks with a tokenizer's own parts.

Natural text repeats its words, so a task remembers what each space-separated
piece becomes and asks the library for new pieces only.  The result is what
``Tokenizer.encode(text, add_special_tokens=False)`` gives for the whole text:
texts in which a piece could depend on its neighbours go through the library
whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHE_ENTRIES = 350_000
LONGEST_CACHED = 48
# A word of Latin letters and the marks after it: no tokenizer here splits or joins these otherwise.
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*#$%&)]*)")
# The same, and one more after a line break.
WORDS = (r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?*#$%&)]*)"
         r"(?:(?P<line>\n)(?P<next_letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<next_marks>[.,;:!?*#$%&)]*))?$")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, read once where the job is planned and sent
    along with it, so executors need no file of their own."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Memory(dict):
    """Values by key, made when first asked for.

    At most about ``CACHE_ENTRIES`` of the values made here are held.  When
    half as many are new, those not asked for since the last time are dropped.
    Values of ``keep`` stay.
    """

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make
        self.kept: dict = {}
        self.older: dict = {}

    def keep(self, known: dict) -> None:
        """Hold these values for good."""
        if known is not self.kept:
            self.kept = known
            self.update(known)

    def __missing__(self, key: str):
        made = self.older.get(key)
        if made is None:
            made = self.make(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= CACHE_ENTRIES // 2 + len(self.kept):
                self.older = dict(self)
                self.clear()
                self.update(self.kept)
            self[key] = made
        return made


class Pieces:
    """What ``value`` makes of a text's token ids, piece by piece.

    ``value`` turns a list of ids into something that adds up over the pieces
    of a text: their number, or the ids as bytes.  ``pieces`` has them by
    piece, without its leading space.
    """

    def __init__(self, spec: str, value: Callable):
        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        self.normalize = self.tokenizer.normalizer.normalize_str if parts.get("normalizer") else str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.model = self.tokenizer.model
        self.value = value
        self.pieces = Memory(self._piece)
        self.words = Memory(self._word)
        # Special strings are found in the whole text.  A space between other
        # white space may belong to either neighbour.
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.whole = re.compile("|".join([*map(re.escape, self.special), r"\s \s"]))
        self.plain = not parts.get("truncation") and not parts.get("padding")
        # How the tokenizer writes a letter, and a space before a word.
        self.letters = {c: self.split(self.normalize(chr(c)))[0][0] for c in range(65, 256) if WORD.fullmatch(chr(c))}
        self.same = all(chr(c) == text for c, text in self.letters.items() if c < 128)
        found = [word for word, _ in self.split(self.normalize(" ab,."))]
        self.mark = found[0].removesuffix("ab")
        self.by_word = found == [self.mark + "ab", ",."]
        line = [word for word, _ in self.split(self.normalize("\n"))]
        self.by_line = self.by_word and [w for w, _ in self.split(self.normalize(" ab.\nab,"))] == [self.mark + "ab", ".", *line, "ab", ","]

    def _word(self, word: str):
        return self.value([t.id for t in self.model.tokenize(word)])

    def _piece(self, rest: str):
        """The value of a piece that follows a space."""
        if self.by_word and (found := WORD.fullmatch(rest)):
            letters, marks = found.groups()
            if marks:  # the letters are a piece too: they are remembered once, as that
                return self.pieces[letters] + self.words[marks]
            return self._word(self.mark + (letters if letters.isascii() and self.same else letters.translate(self.letters)))
        return self.separate(" " + rest)

    def separate(self, text: str):
        """The value of a text that stands alone."""
        words = [self.words[word] for word, _ in self.split(self.normalize(text))]
        return reduce(add, words) if words else self.value([])

    def values(self, text: str) -> Iterator:
        """Values whose sum (or concatenation) is the text's."""
        if not self.plain or self.whole.search(text):
            return iter([self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)])
        first, *rest = text.split(" ")
        return chain([self.separate(first)], map(self.pieces.__getitem__, rest))


class BlockPieces(Pieces):
    """``Pieces`` of many texts at once, for a ``value`` that gives bytes.

    Each distinct word of a block of texts is tokenized once, and nothing of
    it is remembered after the block: what a worker holds does not grow with
    the vocabulary of the corpus.
    """

    def _distinct(self, words: pa.Array, mark: str = "") -> pa.Array:
        """The values of words of letters or of marks; an empty one has none."""
        coded = words.dictionary_encode()
        known = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), " ")[0].as_py()
        written = known if known.isascii() and self.same else known.translate(self.letters)
        values = [self._word(mark + word) if word else b"" for word in written.split(" ")]
        return pa.array(values[:len(coded.dictionary)], pa.large_binary()).take(coded.indices)

    def _pieces(self, rest: pa.Array) -> pa.Array:
        """The values of distinct pieces that follow a space."""
        if not self.by_line:
            return pa.array([self.separate(" " + piece) for piece in rest.to_pylist()], pa.large_binary())
        found = pc.extract_regex(rest, WORDS)
        others = found.is_null()
        letters, marks, line, next_letters, next_marks = found.flatten()
        nothing, line_break = (pa.scalar(v, pa.large_binary()) for v in (b"", self.separate("\n")))
        values = pc.binary_join_element_wise(
            self._distinct(letters, self.mark), self._distinct(marks), pc.if_else(pc.equal(line, "\n"), line_break, nothing),
            self._distinct(next_letters), self._distinct(next_marks), nothing)
        alone = [self.separate(" " + piece) for piece in rest.filter(others).to_pylist()]
        return pc.replace_with_mask(values, others, pa.array(alone, pa.large_binary()))

    def text_values(self, texts: pa.Array) -> Iterator[bytes]:
        """The value of each text; none of them is NULL."""
        split = pc.split_pattern(texts, " ")
        starts, pieces = split.offsets.to_numpy(), split.flatten()
        coded = pieces.dictionary_encode()
        ids = self._pieces(coded.dictionary).take(coded.indices)
        ends, data = np.frombuffer(ids.buffers()[1], np.int64), memoryview(ids.buffers()[2])

        # Texts that the library reads whole.  Where one text ends and the next begins may count too: that only costs time.
        blank = pc.match_substring_regex(coded.dictionary, r"^$|^[\s\pZ\x0B\x1C-\x1F\x{85}]|[\s\pZ\x0B\x1C-\x1F\x{85}]$")
        blank = blank.take(coded.indices).to_numpy(zero_copy_only=False)
        whole = np.full(len(texts), not self.plain)
        whole[np.searchsorted(starts, np.flatnonzero(blank[:-1] & blank[1:]), "right") - 1] = True
        for special in self.special:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)

        for i, first in enumerate(pieces.take(pa.array(starts[:-1])).to_pylist()):
            if whole[i]:
                yield b"".join(self.values(texts[i].as_py()))
            else:
                yield self.separate(first) + data[ends[starts[i] + 1]: ends[starts[i + 1]]]


@lru_cache(maxsize=4)
def worker_pieces(spec: str, value: Callable, kind: type[Pieces] = Pieces) -> Pieces:
    """The worker's own ``Pieces``: later tasks go on with what earlier ones remember."""
    return kind(spec, value)
