"""Token ids of whole texts by the ``tokenizers`` library, as little-endian 32-bit bytes."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import regex

from tillroll.llm.bpe import PIECE_PATTERN, StretchMemory, StretchTable

# Stretches of text that a worker remembers, and a third as many words, at 200 bytes each.
REMEMBERED = 2_400_000


class TextEncoder:
    """Encode texts with a tokenizer file, asking the library once per distinct word.

    The words of a text that are not known yet are asked for together.

    Byte-level tokenizers of this family encode every word, number and run of symbols or white
    space on its own, so a text's ids are its pieces' ids in order. A text that holds an added token
    goes to the library whole. Truncation and padding settings of the file are not applied.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split = regex.compile(PIECE_PATTERN).findall
        self.pieces = StretchMemory(self.ask, remembered // 3)
        self.table = StretchTable(self.join, remembered, self.ask_words)
        self.line_end = self.ask("\n")

    def ask(self, text: str) -> bytes:
        """The library's ids of one text."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def ask_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Words and their ids after a space, from one call that has each word on its own line.

        A line end before a space is always a token by itself, so the ids part there. Words that
        hold a line end themselves are left out.
        """
        words = [word for word in words if "\n" not in word]
        if not words or len(self.line_end) != 4:
            return iter(())
        lines = "".join([f" {word}\n" for word in words[:-1]]) + " " + words[-1]
        (encoding,) = self.tokenizer.encode_batch_fast([lines], add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        ends = [*(4 * np.flatnonzero(ids == np.frombuffer(self.line_end, "<u4"))).tolist(), 4 * len(ids)]
        ids = ids.tobytes()
        starts = [0, *[end + 4 for end in ends[:-1]]]
        return zip(words, [ids[a:b] for a, b in zip(starts, ends, strict=True)], strict=True)

    def join(self, stretch: str) -> bytes:
        """Ids of a stretch from those of its words and symbols, most of which are known."""
        return b"".join([self.pieces[piece] for piece in self.split(stretch)])

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, four bytes each; a null text has none."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            return self.ask(text)
        return b"".join(self.table.of(text))


@cache
def encoder_at(path: str, remembered: int = REMEMBERED) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return TextEncoder(path, remembered)
