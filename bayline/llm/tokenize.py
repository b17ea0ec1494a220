"""Turn texts into token ids with a word-level BPE tokenizer, in pieces of bounded length."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayline.llm.text import whole_text

REMEMBERED_WORDS = 400_000
TEXTS_AT_ONCE = 256
WORD_END = "</w>"

# Printable ASCII and composed Latin letters whose lower case is one letter.
_PLAIN = re.compile("[!-~À-įı-ňŊ-ž]+")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def id_type(definition: dict) -> np.dtype:
    """Two bytes for an id where the whole vocabulary fits in them, otherwise four."""
    highest = max([*definition["model"]["vocab"].values(), *(token["id"] for token in definition["added_tokens"])])
    return np.dtype("<u2" if highest < 1 << 16 else "<u4")


def checksum(ids: bytes, kind: np.dtype) -> int:
    """CRC-32 of ids written as little-endian 32-bit numbers."""
    return zlib.crc32(np.frombuffer(ids, kind).astype("<u4"))


class WordEncoder:
    """Token ids of texts by a tokenizer whose words are encoded one by one.

    Between ASCII white space every word has the same ids wherever it stands, so they are
    remembered.  New plain words go through ``tiktoken`` with the tokenizer's own vocabulary,
    which is several times faster for single words; all others go through ``tokenizers``.
    """

    def __init__(self, definition: str, kind: np.dtype = np.dtype("<u4")):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()
        # A zero byte stands for the end of a word.
        ranks = {bytes(letters[c] for c in token.removesuffix(WORD_END)) + b"\0" * token.endswith(WORD_END): rank
                 for token, rank in parts["model"]["vocab"].items()}
        self.ends = np.zeros(max(ranks.values()) + 2, dtype=bool)
        self.ends[[rank for token, rank in ranks.items() if token.endswith(b"\0")]] = True
        ranks[b"\0"] = len(self.ends) - 1
        self.kind = kind
        self.bpe = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if _PLAIN.fullmatch(w) and "<|" not in w]
        parts = [[w.lower()] if w.isalpha() else self.pattern.findall(w.lower()) for w in plain]
        if plain:
            ids = np.array(self.bpe.encode_ordinary("\0".join(p for some in parts for p in some) + "\0"), dtype=np.int64)
            last = np.flatnonzero(self.ends[ids])[np.cumsum([len(some) for some in parts]) - 1] + 1
            data, at = ids.astype(self.kind).tobytes(), 0
            for word, end in zip(plain, (last * self.kind.itemsize).tolist()):
                self.known[word] = data[at:end]
                at = end
        others = [w for w in words if w not in self.known]
        for word, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, dtype=self.kind).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian numbers of the type ``kind``."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        new = {w for some in words for w in some}.difference(self.known)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, some)) for some in words]


@lru_cache(maxsize=4)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition, id_type(json.loads(definition)))


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int | None = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut it into pieces of ``max_tokens``.

    Only documents longer than that are cut; their last piece may be shorter.  Columns: the
    id, ``piece`` (from 0), ``start`` (tokens before it), ``length``, ``ids`` (little-endian
    numbers of ``id_type``), and ``task`` and ``nth``, which number the pieces of one length:
    ``nth`` counts them from 0 within each task.  A null text counts as an empty one.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    rows = docs.select(F.col(id_col), whole_text(text_col).alias("__text"))
    columns = [id_col, "piece", "start", "length", "task", "nth", "ids"]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition)
        size = encoder.kind.itemsize
        ending = b"" if end_id is None else int(end_id).to_bytes(size, "little")
        task, seen = TaskContext.get().partitionId(), [0] * (max_tokens + 1)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                found = []
                for doc, ids in zip(part[id_col], encoder.encode(part["__text"].tolist())):
                    ids += ending
                    for number, start in enumerate(range(0, max(len(ids), 1), size * max_tokens)):
                        piece = ids[start:start + size * max_tokens]
                        length = len(piece) // size
                        found.append((doc, number, start // size, length, task, seen[length], piece))
                        seen[length] += 1
                yield pd.DataFrame(found, columns=columns)

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(pieces, f"`{id_col}` {kind}, piece int, start long, length long, task int, nth long, "
                                    "ids binary")
