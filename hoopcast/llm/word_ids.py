"""Token ids of long texts from a tokenizer that drops white space.

Such a tokenizer ends its pieces at every space, so a word has the same ids
wherever it stands.  Each distinct word is encoded once and looked up after
that, which saves most of the work on whole collections.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

# Latin letters that stay one letter in lower case (so not the dotted capital I).
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ſ"

# Signs and digits after which, or before which, a word always ends.  An apostrophe can
# belong to the letters that follow it, and "<" can open a special token.
SIGNS = "!-&(-;=-@\\[-`{-~"

SEGMENT = re.compile(rf"[{LATIN}]+(?=[{SIGNS}' \n]|\Z)|[{SIGNS}]+(?=[{LATIN} \n]|\Z)|[^ \n]+")
WORD = re.compile(rf"[{LATIN}]+\Z")

KEPT_WORDS = 600_000


class _Letters(dict):
    """What normalising and splitting make of each single letter, by code point."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        small = self.tokenizer.normalizer.normalize_str(chr(code))
        self[code] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(small))
        return self[code]


class WordIds(dict):
    """Ids of words and signs, four little-endian bytes each, encoded when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _Letters(self.tokenizer)

    def __missing__(self, segment: str) -> bytes:
        if WORD.match(segment):
            ids = [token.id for token in self.tokenizer.model.tokenize(segment.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(segment, add_special_tokens=False).ids
        self[segment] = coded = array("I", ids).tobytes()
        return coded

    def encode(self, text: str) -> bytes:
        """Ids of the whole ``text``, the same as the tokenizer gives for it at once."""
        if len(self) > KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, SEGMENT.findall(text)))
