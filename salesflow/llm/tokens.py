"""Token ids of texts by a public BPE vocabulary file, at a cost per distinct word.

The vocabulary lower-cases text, drops white space and never joins characters
across it, so the ids of a text are the ids of its words. Frequent shapes of
words (Latin letters, then punctuation) go straight to the BPE model; all
others pass through the tokenizer's whole chain.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from salesflow.llm import words

CACHED_WORDS = 1_000_000
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-Þß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """Latin-1 letters beyond ASCII as byte-level BPE spells them.

    Byte-level vocabularies show printable bytes as themselves and move the
    others, in ascending order, to code points from 256.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in printable)}
    return {c: "".join(moved.get(b, chr(b)) for b in chr(c).encode()) for c in range(0xC0, 0x100)}


class WordTokenizer:
    """Token ids of text columns; keeps the ids of recent words, up to a bound."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def encode_word(self, word: str) -> bytes:
        """The ids of one word as unsigned 32-bit integers, and a note of them."""
        plain = PLAIN.fullmatch(word)
        if plain and plain[2]:
            tail = self.known.get(plain[2]) or self.chain(plain[2])
            ids = (self.known.get(plain[1]) or self.encode_word(plain[1])) + tail
        elif plain:
            stem = word.lower()
            pieces = self.tokenizer.model.tokenize(stem if stem.isascii() else stem.translate(self.letters))
            ids = array("I", [piece.id for piece in pieces]).tobytes()
        else:
            ids = self.chain(word)
        self.known[word] = ids
        return ids

    def chain(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts; NULL is empty."""
        split = words.split_words(texts)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known = self.known.get
        each = [known(w) or self.encode_word(w) for w in split.vocabulary.to_numpy(zero_copy_only=False)]
        lengths = np.fromiter(map(len, each), np.int64, len(each)) // 4
        flat = np.frombuffer(b"".join(each), np.uint32)
        first = np.cumsum(lengths) - lengths
        ids = flat[words.ragged(first[split.codes], lengths[split.codes])]
        totals = np.concatenate([[0], np.cumsum(lengths[split.codes])])
        return ids, totals[split.starts]
