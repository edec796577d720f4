"""Token ids of whole texts, with each distinct word encoded once per task.

The tokenizers used here never merge symbols across the gap in front of a word.  Texts are therefore
cut there, and a table of known words gives their ids; only new words are encoded.  The table holds a
bounded number of words.  When it is full, and after each task, the words met first stay: they are the
common ones.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_WORDS = 500_000
COMMON_WORDS = 100_000  # words that stay known when the table is full and between tasks

# Unicode white space; a text with two such characters in a row is cut by a pattern instead
_SPACE = "\\x09-\\x0d\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_TWO_SPACES = re.compile(f"[{_SPACE}][{_SPACE}]")
_SPACED_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

Encoded = tuple[np.ndarray, np.ndarray]  # flat ids, number of ids of each item


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``starts[k] .. starts[k] + lengths[k]``, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class _Numbers(dict):
    """Numbers new words in the order in which they are looked up."""

    def __missing__(self, word):
        number = self[word] = len(self)
        return number


class WordwiseEncoder:
    """Encodes texts through ``encode_words``, which gets exact pieces of text and returns their ids."""

    def __init__(self, encode_words: Callable[[list[str]], Encoded], max_words: int = MAX_WORDS):
        self.encode_words, self.max_words = encode_words, max_words
        self._numbers = _Numbers()
        self._ids = np.zeros(0, np.int32)
        self._starts = self._lengths = np.zeros(0, np.int64)

    def shrink(self) -> None:
        """Forget all but the words met first, so that a worker's next tasks have the memory."""
        keep = min(COMMON_WORDS, self.max_words // 2)
        if len(self._numbers) > keep:
            self._numbers = _Numbers(zip(islice(self._numbers, keep), range(keep)))
            self._lengths = self._lengths[:keep].copy()
            self._starts = self._starts[:keep].copy()
            self._ids = self._ids[: int(self._lengths.sum())].copy()

    def encode(self, texts: list[str]) -> Encoded:
        """Flat ids of all texts and the number of ids of each."""
        # the words to come stay in use, and a collector that looks them through finds no garbage
        collecting = gc.isenabled()
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            if collecting:
                gc.enable()

    def _encode(self, texts: list[str]) -> Encoded:
        if len(self._numbers) > self.max_words:
            self.shrink()
        known, look_up = len(self._numbers), self._numbers.__getitem__
        numbers: list[np.ndarray] = [np.zeros(0, np.int32)] * len(texts)
        plain = []
        for k, text in enumerate(texts):
            if _TWO_SPACES.search(text):
                words = [(w,) for w in _SPACED_WORD.findall(text)]
                numbers[k] = np.fromiter(map(look_up, words), np.int32, len(words))
            else:
                plain.append(k)
        if plain:
            # each different word of these texts is looked up once
            words = pc.split_pattern(pc.replace_substring(pa.array([texts[k] for k in plain], pa.large_string()), "\n", " \n"), " ")
            starts, coded = words.offsets.to_numpy(), words.values.dictionary_encode()
            found = np.fromiter(map(look_up, coded.dictionary.to_numpy(zero_copy_only=False)), np.int32, len(coded.dictionary))[coded.indices.to_numpy()]
            first = words.values.take(words.offsets[:-1]).to_pylist()
            found[starts[:-1]] = np.fromiter(map(look_up, ((w,) for w in first)), np.int32, len(first))
            for k, a, b in zip(plain, starts[:-1].tolist(), starts[1:].tolist()):
                numbers[k] = found[a:b]
        counts = [len(n) for n in numbers]
        if len(self._numbers) > known:
            self._learn(known)
        words = np.concatenate(numbers) if numbers else np.zeros(0, np.int32)
        lengths = self._lengths[words]
        ids = self._ids[ranges(self._starts[words], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum(counts, dtype=np.int64)]
        return ids, np.diff(ends, prepend=0)

    def _learn(self, known: int) -> None:
        new = list(islice(reversed(self._numbers), len(self._numbers) - known))[::-1]
        # a tuple is a piece as it stands; a plain word follows a space, or a line end that it carries
        pieces = [w[0] if isinstance(w, tuple) else w if w[:1] == "\n" else " " + w for w in new]
        ids, lengths = self.encode_words(pieces)
        self._starts = np.concatenate((self._starts, len(self._ids) + np.cumsum(lengths) - lengths))
        self._lengths = np.concatenate((self._lengths, lengths))
        self._ids = np.concatenate((self._ids, ids.astype(np.int32)))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> str:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b) if b in printable else chr(next(others)) for b in range(256))


def library_encoder(tokenizer: str, max_words: int = MAX_WORDS) -> WordwiseEncoder:
    """Encodes as the ``tokenizers`` library does with ``add_special_tokens=False``, given a tokenizer's JSON.

    Words of plain Latin letters go straight to the library's model; it splits everything else itself.
    Supported are byte-level tokenizers and those that drop white space and fold case."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
    whole = Tokenizer.from_str(tokenizer)
    whole.no_truncation()
    whole.no_padding()
    config = json.loads(tokenizer)
    splitter = config["pre_tokenizer"]
    spaced = splitter["type"] == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"] and not config["normalizer"]
    folded = splitter["type"] == "Sequence" and splitter["pretokenizers"][0].get("behavior") == "Removed" and splitter["pretokenizers"][0].get("invert")
    if not spaced and not folded:
        raise ValueError("the tokenizer may join symbols across the gap in front of a word")
    letters = dict(enumerate(byte_characters()))
    model = whole.model

    marks = {mark: whole.encode(mark, add_special_tokens=False).ids for mark in ("", "\n", *".,!?;:")}

    def encode_words(pieces: list[str]) -> Encoded:
        found: list[list[int] | None] = []
        rest = []
        for k, piece in enumerate(pieces):
            # a line end before a word and one mark behind it are words of their own
            before = "\n" if piece[:1] == "\n" else ""
            after = piece[-1:] if piece[-1:] in marks and len(piece) > 1 else ""
            piece = piece[len(before) : len(piece) - len(after)]
            word = piece[1:] if piece[:1] == " " else piece
            # letters below U+0250 are in composed form and fold one by one, but for one that gets a mark
            if word.isalpha() and (word.isascii() or max(word) < "\u0250" and "\u0130" not in word):
                if folded:
                    piece = word.lower()
                if not piece.isascii() or not folded:
                    piece = piece.encode().decode("latin-1").translate(letters)
                ids = [t.id for t in model.tokenize(piece)]
                found.append([*marks[before], *ids, *marks[after]] if before or after else ids)
            else:
                found.append(None)
                rest.append(k)
        for k, encoding in zip(rest, whole.encode_batch_fast([pieces[k] for k in rest], add_special_tokens=False)):
            found[k] = encoding.ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

    return WordwiseEncoder(encode_words, max_words)


_encoders: dict[tuple, WordwiseEncoder] = {}


def task_encoder(make: Callable[..., WordwiseEncoder], *arguments) -> WordwiseEncoder:
    """The encoder of this Python worker, kept between tasks so that common words stay known."""
    key = (make.__module__, make.__qualname__, *map(hash, arguments))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = make(*arguments)
    return _encoders[key]
