"""Token ids of whole texts from a tokenizer file, with repeated words encoded once.

Byte-pair tokenizers split a text into words before merging, and a space after
a non-space always starts a new word.  So a text's ids are those of its
space-separated pieces in order, and a piece that was seen before needs no new
encoding.  Most tokenizers also set a single line break apart, and then a piece
is split there as well.  All ids come from the ``tokenizers`` library; each Python worker
keeps the ids of the pieces it met.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")
SPACE_AFTER_SPACE = re.compile(r"\s ")
LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'  # ASCII punctuation but the apostrophe
NO_SPACE = "\0"  # marks a piece that no space precedes
MOST_PIECES = 1_000_000


class _Letters(dict):
    """How the tokenizer hands a letter to its merges; NO_SPACE if not as part of a word."""

    def __init__(self, prepare):
        super().__init__()
        self.prepare = prepare

    def __missing__(self, code: int) -> str:
        parts = self.prepare(chr(code))
        self[code] = parts[0] if len(parts) == 1 else NO_SPACE
        return self[code]


class _Pieces(dict):
    """The ids of each piece, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = _Letters(self._prepare)
        self.space = self._prepare(" a")[0].removesuffix(self._prepare("a")[0])
        self.lines_apart = all(self._prepare(f"{x}\n{y}") == [part for text in (x, "\n", y) for part in self._prepare(text)]
                               for x in "a1." for y in "a1.")

    def _prepare(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(PUNCTUATION)
        if self.lines_apart and "\n" in piece and len(lines := LINE_BREAK.split(piece)) > 1:
            ids = self[NO_SPACE + "\n"].join([self[lines[0]], *(self[NO_SPACE + line] for line in lines[1:])])
        elif word and len(word) < len(piece) and self._ends_word(word[-1]):
            ids = self[word] + self[NO_SPACE + piece[len(word):]]
        elif (letters := piece.removeprefix(NO_SPACE)).isalpha() and NO_SPACE not in (
                text := letters.translate(self.letters)) and (letters.isascii() or unicodedata.is_normalized("NFC", letters)):
            space = self.space if letters == piece else ""
            ids = array("I", [t.id for t in self.model.tokenize(space + text)]).tobytes()
        else:
            ids = self.whole(piece[1:] if piece.startswith(NO_SPACE) else " " + piece)
        self[piece] = ids
        return ids

    def _ends_word(self, letter: str) -> bool:
        """Whether punctuation after this letter is always a word of its own."""
        return letter.isalpha() and self.letters[ord(letter)] != NO_SPACE

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class WordEncoder:
    """``encode`` gives a text's ids as unsigned 32-bit integers; null has none.

    Strings of special tokens are ordinary text.  At most ``most_pieces`` pieces are
    kept, of about 150 bytes each."""

    def __init__(self, path: str, most_pieces: int = MOST_PIECES):
        self.most_pieces = most_pieces
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.pieces = _Pieces(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if NO_SPACE in text:
            return self.pieces.whole(text)
        if len(self.pieces) > self.most_pieces:
            self.pieces.clear()
        split = SPACE_AFTER_WORD.split(text) if SPACE_AFTER_SPACE.search(text) else text.split(" ")
        split[0] = NO_SPACE + split[0]
        return b"".join(map(self.pieces.__getitem__, split))


@lru_cache(maxsize=4)
def encoder(path: str, most_pieces: int = MOST_PIECES) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    return WordEncoder(path, most_pieces)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
