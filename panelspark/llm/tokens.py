"""Token ids and counts of whole texts, with each distinct piece of text encoded once per task.

The tokenizers here never join characters across the edge between a word and the
white space after it, so a text's tokens are those of its pieces in order. Words
repeat, so a memory of pieces spares most of the encoding. A text with white space
outside ASCII, where that edge is not certain, is encoded whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import cache
from pathlib import Path

from tokenizers import Tokenizer

#: Pieces remembered by a worker. When half of them are new, those not seen lately are forgotten, which changes no result.
REMEMBERED_PIECES = 400_000
#: Longer pieces are rare and not remembered.
LONGEST_PIECE = 48

_PIECES = re.compile("[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_SPACE_RUN = re.compile("[\t-\r ][\t-\r ]")
#: A word of Latin letters, which are never joined with the marks after it (but an apostrophe), nor with each other before encoding.
_LATIN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@[-`{-~]*)")


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a ``tokenizers`` JSON file, without truncation and padding."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _Letters(dict):
    """What the tokenizer's model sees of each letter, by code point."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def seen(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, code: int) -> str:
        self[code] = found = self.seen(chr(code))
        return found


class PieceMemory(dict):
    """What ``keep`` makes of the ids of a piece, by the piece without the one space before it.

    Values of consecutive pieces add up to the value of their text.
    """

    def __init__(self, path: str, keep: Callable[[list[int]], int | bytes]) -> None:
        super().__init__()
        self.older: dict[str, int | bytes] = {}
        self.tokenizer = load_tokenizer(path)
        self.keep = keep
        self.model = self.tokenizer.model
        self.letters = _Letters(self.tokenizer)
        self.start, self.space = (self.letters.seen(text)[:-1] for text in ("a", " a"))
        self.marks = _Marks(self)
        self.newline = self.whole("\n")
        self.starts = _Starts(self)

    def whole(self, text: str) -> int | bytes:
        return self.keep(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def word(self, before: str, word: str) -> int | bytes:
        """The value of Latin letters after what the model sees ``before`` them."""
        return self.keep([t.id for t in self.model.tokenize(before + word.translate(self.letters))])

    def __missing__(self, piece: str) -> int | bytes:
        if (found := self.older.get(piece)) is not None:
            self[piece] = found
            return found
        if len(piece) > LONGEST_PIECE:
            return self.whole(" " + piece)
        if latin := _LATIN.fullmatch(piece):
            word, marks = latin.groups()
            if marks:
                found = self[word] + self.marks[marks]
            else:
                found = self.word(self.space, word)
        else:
            first, *rest = _PIECES.findall(" " + piece)
            found = self[first[1:]] if rest and first[1:2] > " " else self.whole(first)
            for part in rest:
                found += self.whole(part)
        self[piece] = found
        return found

    def values(self, text: str) -> list[int | bytes]:
        """The values of a text's pieces, in order."""
        if len(self) > REMEMBERED_PIECES // 2:
            self.older = self.copy()
            self.clear()
        if not text.isascii() and _WIDE_SPACE.search(text):
            return [self.whole(text)]
        if _SPACE_RUN.search(text):
            return [self[p[1:]] if p[0] == " " and p[1:2] > " " else self.whole(p) for p in _PIECES.findall(text)]
        out = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            out += (self.starts[first], *map(self.__getitem__, rest), self.newline)
        return out[:-1]


class _Marks(dict):
    """Values of marks that follow letters."""

    def __init__(self, memory: PieceMemory) -> None:
        super().__init__()
        self.memory = memory

    def _value(self, piece: str) -> int | bytes:
        return self.memory.whole(piece)

    def __missing__(self, piece: str) -> int | bytes:
        found = self._value(piece)
        if len(self) < REMEMBERED_PIECES // 4 and len(piece) <= LONGEST_PIECE:
            self[piece] = found
        return found


class _Starts(_Marks):
    """Values of pieces at the start of a line, where no space precedes."""

    def _value(self, piece: str) -> int | bytes:
        if len(piece) > LONGEST_PIECE or not (latin := _LATIN.fullmatch(piece)):
            return self.memory.whole(piece)
        word, marks = latin.groups()
        found = self.memory.word(self.memory.start, word)
        return found + self.memory.marks[marks] if marks else found


@cache
def count_memory(path: str) -> PieceMemory:
    return PieceMemory(path, len)


@cache
def id_memory(path: str) -> PieceMemory:
    """Keeps ids as little-endian unsigned 32-bit bytes."""
    return PieceMemory(path, lambda ids: array("I", ids).tobytes())
