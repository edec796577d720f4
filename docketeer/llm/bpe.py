"""Byte-pair encoding and decoding of whole texts in batched numpy rounds.

The symbols of many words lie in one flat array.  In each round the rank of every adjacent pair is found
by binary search over the sorted pair keys, each word takes its lowest rank, and all its pairs of that
rank are merged at once.  Words without a mergeable pair leave the array.  Decoding looks up the bytes
of all ids at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .text_arrays import text_slices
from .token_cache import MAX_WORDS, Encoded, WordwiseEncoder, byte_characters, ranges, task_encoder

# the published split pattern of byte-level tokenizers
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NEVER = np.iinfo(np.int32).max


class BytePairs:
    """Vocabulary and merges of a byte-level tokenizer, from its JSON text."""

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        splitter, model = config["pre_tokenizer"], config["model"]
        if config["normalizer"] or splitter["type"] != "ByteLevel" or not splitter["use_regex"] or splitter["add_prefix_space"] or model["type"] != "BPE":
            raise ValueError("not a plain byte-level BPE tokenizer")
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        characters = byte_characters()
        self.byte_ids = np.array([vocabulary[c] for c in characters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, made = (np.array([vocabulary[x] for x in side], np.int64) for side in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        keys = left << 32 | right
        self._order = np.argsort(keys)
        self._keys, self._made = keys[self._order], made.astype(np.int32)
        # All pairs of one rank can be merged at once if no merge makes a pair of lower rank, that is,
        # if every symbol is used only by merges that come after those that make it.
        rank = np.arange(len(keys))
        last_made, first_used = np.full(max(vocabulary.values()) + 1, -1), np.full(max(vocabulary.values()) + 1, len(keys))
        np.maximum.at(last_made, made, rank)
        np.minimum.at(first_used, left, rank)
        np.minimum.at(first_used, right, rank)
        self._at_once = bool((first_used > last_made).all())
        to_byte = {c: b for b, c in enumerate(characters)}
        tokens = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, number in vocabulary.items():
            tokens[number] = bytes(to_byte[c] for c in token)
        for token, number in self.special.items():
            tokens[number] = token.encode()
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._token_lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._token_starts = np.cumsum(self._token_lengths) - self._token_lengths

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[place] == keys, self._order[place], _NEVER)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> Encoded:
        """Ids of words given as byte symbols, all words in one array; no word is empty."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        done_words, done_symbols = [], []
        ranks = self._ranks(symbols, np.append(symbols[1:], 0)) if len(symbols) else symbols
        ranks[np.flatnonzero(np.diff(word, append=-1))] = _NEVER
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            over = lowest == _NEVER
            if over.any():
                done_words.append(word[over])
                done_symbols.append(symbols[over])
                symbols, word, ranks, lowest = (x[~over] for x in (symbols, word, ranks, lowest))
                continue
            at = np.flatnonzero(ranks == lowest)
            if self._at_once:  # in a run of overlapping pairs, take every other one from the left
                new_run = np.diff(at, prepend=-2) != 1
                run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            else:
                at = at[np.diff(word[at], prepend=-1) != 0]
            symbols[at] = self._made[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # places after the merged symbols have left
            symbols, word = symbols[keep], word[keep]
            ranks = ranks[keep]
            for changed in (at, at[at > 0] - 1):
                following = np.minimum(changed + 1, len(symbols) - 1)
                same = (word[changed] == word[following]) & (following > changed)
                ranks[changed] = np.where(same, self._ranks(symbols[changed], symbols[following]), _NEVER)
        if not done_words:
            return symbols, np.zeros(len(lengths), np.int64)
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def encode_words(self, pieces: list[str]) -> Encoded:
        """Ids of pieces of text that no merge crosses; special tokens in them keep their own ids."""
        words: list[str] = []
        counts, specials = [], []
        for piece in pieces:
            before = len(words)
            if self._special and self._special.search(piece):
                for part in self._special.split(piece):
                    if part in self.special:
                        specials.append((len(words), self.special[part]))
                        words.append("\0")
                    else:
                        words += _WORD.findall(part)
            elif piece.isalpha() or piece[:1] == " " and piece[1:].isalpha():
                words.append(piece)
            else:
                words += _WORD.findall(piece)
            counts.append(len(words) - before)
        encoded = [w.encode() for w in words]
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        ids, lengths = self.merge(symbols, np.fromiter(map(len, encoded), np.int64, len(encoded)))
        ends = np.concatenate(([0], np.cumsum(lengths)))
        for place, number in specials:
            ids[ends[place]] = number
        return ids, np.diff(ends[np.cumsum(counts, dtype=np.int64)], prepend=0)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Texts of id sequences that follow each other in ``ids``."""
        sizes = self._token_lengths[ids]
        data = self._token_bytes[ranges(self._token_starts[ids], sizes)].tobytes()
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(lengths)))].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


class _Coder(WordwiseEncoder):
    def __init__(self, tokenizer: str, max_words: int = MAX_WORDS):
        self.pairs = BytePairs(tokenizer)
        super().__init__(self.pairs.encode_words, max_words)


def encode_and_decode(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the text that the ids give back, of every row of ``docs``.

    ``tokenizer`` is the JSON text of a byte-level tokenizer file.  Null and empty texts have no ids
    and decode to an empty text."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = task_encoder(_Coder, shared.value)
        for batch in text_slices(batches):
            ids, lengths = coder.encode(batch.column("text").fill_null("").to_pylist())
            offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, ids), pa.array(coder.pairs.decode(ids, lengths), pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(code, "doc_id long, ids array<int>, decoded string")
