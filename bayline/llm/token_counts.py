"""Count the tokens of whole texts, however long, with a byte-level tokenizer.

Two things keep this fast and in bounded memory:

* A byte-level pre-tokenizer never joins a word to the white space after it, so the text
  may be cut before a space that follows a word.  The pieces repeat, and a piece's count
  is remembered.
* A huge text is encoded in overlapping chunks with offsets.  Neighbouring chunks are
  spliced at a place in their overlap where both have the end of a token and where such a
  cut is proven safe.  If the overlap has no such place, it is widened.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayline.llm.text import whole_text
from bayline.llm.tokenize import byte_letters

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
REMEMBERED_PIECES = 400_000
TEXTS_AT_ONCE = 256

# White space before a space: there the cut before the space is not safe.
_DOUBLE_SPACE = re.compile(r"\s ")
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")
_PLAIN_PIECE = re.compile("(?: [!-~À-ž]+(?:\n[!-~À-ž]+)*)")
# How byte-level tokenizers split a text into words.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenCounter:
    """Counts tokens with a tokenizer of the ``tokenizers`` library, given as its JSON text."""

    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}
        self.bpe = None
        parts = json.loads(definition)
        if (parts["pre_tokenizer"] or {}).get("type") == "ByteLevel" and parts["normalizer"] is None:
            import tiktoken
            letters = byte_letters()
            special = {token["content"] for token in parts["added_tokens"]}
            ranks = {bytes(letters[c] for c in token): rank for token, rank in parts["model"]["vocab"].items()
                     if token not in special}
            self.bpe = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
            self.widths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
            self.widths[list(ranks.values())] = [len(token) for token in ranks]

    def _learn(self, pieces: list[str]) -> None:
        """Remember the counts of new pieces.

        Plain pieces after a space may stand in one string without touching each other's
        tokens, and ``tiktoken`` encodes that with the same vocabulary several times faster.
        """
        plain = [p for p in pieces if _PLAIN_PIECE.fullmatch(p) and "<|" not in p] if self.bpe else []
        if plain:
            ids = np.array(self.bpe.encode_ordinary("".join(plain)), dtype=np.int64)
            token_ends = np.cumsum(self.widths[ids])
            piece_ends = np.cumsum([len(p.encode()) for p in plain])
            upto = np.searchsorted(token_ends, piece_ends, side="right")
            self.known.update(zip(plain, np.diff(upto, prepend=0).tolist()))
        others = [p for p in pieces if p not in self.known]
        for piece, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[piece] = len(encoding)

    def counts(self, texts: list[str]) -> list[int]:
        pieces = [self._pieces(text) if len(text) <= self.chunk else None for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        new = {piece for some in pieces if some for piece in some}.difference(self.known)
        if new:
            self._learn(list(new))
        return [self.count_in_chunks(text) if some is None else sum(map(self.known.__getitem__, some))
                for text, some in zip(texts, pieces)]

    @staticmethod
    def _pieces(text: str) -> list[str]:
        if text.startswith(" ") or _DOUBLE_SPACE.search(text):
            return _SAFE_CUT.split(text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]

    def _token_ends(self, text: str, start: int, end: int) -> np.ndarray:
        """Ends of the tokens of ``text[start:end]``, as places in the whole text."""
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return np.array([e for _, e in encoding.offsets], dtype=np.int64) + start

    def count_in_chunks(self, text: str) -> int:
        """Tokens of a long text, from overlapping chunks."""
        total, since = 0, 0  # tokens up to the last splice, and that place
        start, end = 0, min(self.chunk + self.overlap, len(text))
        ends = self._token_ends(text, start, end)
        while end < len(text):
            overlap, next_start = self.overlap, end - self.overlap
            next_end = min(next_start + self.chunk + overlap, len(text))
            next_ends = self._token_ends(text, next_start, next_end)
            while True:
                shared = np.intersect1d(ends[ends > max(since, next_start)], next_ends)
                cut = next((p for p in shared.tolist() if p < end and text[p] in " \n" and not text[p - 1].isspace()),
                           None)
                if cut is not None or end >= next_end:
                    break
                overlap *= 4  # let the earlier chunk reach further into the later one
                end = min(next_start + overlap, next_end)
                ends = self._token_ends(text, start, end)
            if cut is None:  # the earlier chunk now holds all of the later one
                if end < len(text):
                    end = min(end + self.chunk, len(text))
                    ends = self._token_ends(text, start, end)
                continue
            total += int(((ends > since) & (ends <= cut)).sum())
            since, start, end, ends = cut, next_start, next_end, next_ends
        return total + int((ends > since).sum())


@lru_cache(maxsize=4)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """One row per input row: its columns but the text, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Special strings inside a text count as the tokenizer treats them by default; no tokens
    are added at the ends and nothing is cut off.  A null text counts as an empty one, with
    0 tokens.  Input columns with the new names are replaced.  The tokenizer's file is read
    on the driver and sent to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    docs = docs.drop("n_bytes", "n_tokens").withColumn("__text", whole_text(text_col))

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter = _counter(definition)
        found: list[int] = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            found += counter.counts(texts.iloc[at:at + TEXTS_AT_ONCE].tolist())
        return pd.Series(found, dtype="int64")

    return docs.withColumns({"n_bytes": F.octet_length("__text").cast("long"), "n_tokens": tokens("__text")}).drop(
        "__text", text_col)
