"""Token ids and token counts of whole texts.

A word tokenizer (white space is dropped, words never merge across it) gives each
white-space separated chunk the same ids wherever it stands. Texts are therefore encoded
chunk by chunk, and each worker remembers the chunks it has met. Tokenizers of any other
kind encode the whole text at once.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Chunks a worker remembers before it starts afresh; about 150 bytes each.
REMEMBERED_CHUNKS = 300_000

# The character that a byte-level vocabulary writes for each byte: printable Latin-1 bytes
# stand for themselves, the others follow from code point 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + n) for n, b in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))}

# The split rule of word tokenizers whose pre-tokens cannot hold white space.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Encoder:
    """Ids of texts by the ``tokenizers`` file at ``path``, as little-endian unsigned
    32-bit integers in one ``bytes`` value. No begin or end tokens are added; special
    strings inside a text become their special ids, as the library does by default."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.by_chunk = _splits_at_white_space(config)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if not self.by_chunk:
            return self._library(text)
        chunks = text.replace("\n", " ").split(" ")
        known = self.known
        try:
            return b"".join(map(known.__getitem__, chunks))
        except KeyError:
            if len(known) > REMEMBERED_CHUNKS:
                known.clear()
            for chunk in set(chunks).difference(known):
                known[chunk] = self._chunk(chunk)
            return b"".join(map(known.__getitem__, chunks))

    def _chunk(self, chunk: str) -> bytes:
        """Ids of one chunk. A word of Latin-1 letters is one pre-token, so only the merges
        are left to do; a comma or full stop after it is a pre-token of its own."""
        if chunk.isalpha() and max(chunk) <= "ÿ":
            word = chunk.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            return array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()
        if chunk[-1:] in (",", ".") and chunk[:-1].isalpha():
            word, mark = chunk[:-1], chunk[-1]
            return (self.known.get(word) or self._chunk(word)) + (self.known.get(mark) or self._library(mark))
        return self._library(chunk)

    def _library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _splits_at_white_space(config: dict) -> bool:
    """Whether the tokenizer treats each white-space separated chunk on its own, lower-cased."""
    normalizers = (config.get("normalizer") or {}).get("normalizers", [])
    steps = (config.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    split = steps[0]
    return ([n["type"] for n in normalizers] == ["NFC", "Replace", "Lowercase"]
            and split.get("type") == "Split" and split.get("invert") is True
            and split.get("behavior") == "Removed"
            and split.get("pattern") == {"Regex": WORD_SPLIT})


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for ``path``, kept between tasks."""
    return Encoder(path)


class Counter:
    """Number of tokens of a text. Vocabulary strings that provably encode alone as one
    token are counted directly; merges run only for the other chunks."""

    def __init__(self, path: str):
        self.sentencepiece = None
        if path.endswith(".model"):
            import sentencepiece

            self.sentencepiece = sentencepiece.SentencePieceProcessor(model_file=path)
            return
        self.encoder = encoder(path)  # a worker holds the tokenizer once
        self.whole = dict.fromkeys(whole_tokens(self.encoder), 1) if self.encoder.by_chunk else {}
        self.known = dict(self.whole)

    def count(self, text: str) -> int:
        if self.sentencepiece is not None:
            return len(self.sentencepiece.encode(text))
        if not self.encoder.by_chunk:
            return len(self.encoder.encode(text)) // 4
        if text.isascii() and "<|" not in text:  # upper-case special strings are ordinary text
            text = text.lower()  # more chunks then equal a vocabulary string
        chunks = text.replace("\n", " ").split(" ")
        known = self.known
        try:
            return sum(map(known.__getitem__, chunks))
        except KeyError:
            if len(known) > REMEMBERED_CHUNKS:
                self.known = known = dict(self.whole)
            for chunk in set(chunks).difference(known):
                known[chunk] = len(self.encoder._chunk(chunk)) // 4
            return sum(map(known.__getitem__, chunks))


def whole_tokens(encoder: Encoder) -> list[str]:
    """Vocabulary strings that encode alone as exactly one token. Each is tried with the
    library itself, so a string that the merges would split is left out."""
    end = encoder.tokenizer.model.end_of_word_suffix or ""
    words = [w.removesuffix(end) for w in encoder.tokenizer.get_vocab(with_added_tokens=False)
             if w.endswith(end) and w.isascii()]
    encode = encoder.tokenizer.encode
    return [w for w in words if w and len(encode(w, add_special_tokens=False).ids) == 1]


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """The worker's counter for ``path``, kept between tasks."""
    return Counter(path)


def n_tokens(text: Column, tokenizer: str) -> Column:
    """Token count of a whole text by the tokenizer file at path ``tokenizer``, which every
    executor must be able to open. A missing text counts as an empty one."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(tokenizer).count
        for batch in texts:
            yield pd.Series([tokens(t) for t in batch], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens). Missing and empty texts have 0 of each; repeated rows
    stay repeated; other columns are not read."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                          n_tokens(F.col(text_col), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
