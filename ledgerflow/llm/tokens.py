"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

The vocabulary ignores white space apart from parting words, so a text's ids are the ids of
its words one after the other.  Each worker keeps the words it has met (up to ``limit``), which
is several times faster than running the whole tokenizer over every text; ids are the same.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
from tokenizers import Tokenizer

END_ID = 2


def vocabulary(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Western European letters, then marks: words whose parts are plain to see.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit bytes, worked out when first asked for."""

    def __init__(self, path: str, limit: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.normal, self.split, self.model = (
            self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str,
            self.tokenizer.model.tokenize)

        self.codes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.parts: dict[str, bytes] = {"": b""}
        letters = [chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha() and chr(c).islower()]
        self.spelled = {ord(c): self.split(c)[0][0] for c in letters}

    def __missing__(self, word: str) -> bytes:
        if plain := PLAIN.fullmatch(word):
            ids = self._part(plain[1].lower()) + self._part(plain[2])
        else:
            ids = b"".join(self._ids(piece) for piece, _ in self.split(self.normal(word)))
        if len(self) < self.limit:
            self[word] = ids
        return ids

    def _ids(self, piece: str) -> bytes:
        return b"".join([self.codes[t.id] for t in self.model(piece)])

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = self._ids(part.translate(self.spelled))
            if len(self.parts) < self.limit:
                self.parts[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, without special tokens added; none for a null text."""
        if not text:
            return b""
        if "<|" in text:  # may spell a special token, which is matched before anything else
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if text.isascii():
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One word table per worker process and vocabulary."""
    return WordIds(path)
