"""Stretches of words that repeat with a fixed period, found on a grammar of the texts.

1. The words of many texts become numbers, and Re-Pair writes them as a grammar: pairs of neighbours that
   occur most often are replaced by new symbols, in rounds in which every pair wins that is more frequent
   than the pairs it overlaps.  What never repeats is joined in halves, so that one symbol is left for
   each text.
2. A run lies across the joint of exactly one smallest symbol.  So each symbol is searched once for runs
   across its joint, however often the texts use it: a run of four periods or more has two of them on one
   side of the joint.
3. The runs of a symbol are copied to all places where it was put in.  A run cut off by the end of a
   symbol is part of a longer one, found with a larger symbol, and goes when the intervals are merged.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .scoring import add_text_columns
from .text_arrays import text_bytes, word_hashes, word_spans
from .token_cache import ranges

SHORTEST = 6
PERIODS = 4
CANDIDATES = 1 << 21  # pairs of joint and period that are looked at together
_LEAST_GAIN = 64  # rounds go on while they shorten the texts by more than this part

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


def _frequent_pairs(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose symbol is joined with the next one in this round, and the number of the pair at each."""
    at = np.flatnonzero(joined)
    _, pair, times = np.unique((symbols[at] << 32) | symbols[at + 1], return_inverse=True, return_counts=True)
    rank = np.zeros(len(joined) + 2, np.int64)
    rank[at + 1] = times[pair] * len(times) + pair + 1
    # a pair that overlaps itself (one symbol many times) forms a chain, of which every other place is taken
    starts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
    own, before, after = rank[starts], rank[starts - 1], np.append(rank[starts[1:]], 0)
    lengths = np.diff(np.append(starts, len(rank)))
    wins = (own > before) & (own > after)
    chosen = ranges(starts[wins], lengths[wins])
    chosen = chosen[(chosen - np.repeat(starts[wins], lengths[wins])) % 2 == 0] - 1
    chosen_pair = pair[np.searchsorted(at, chosen)]
    repeated = times[chosen_pair] > 1
    return chosen[repeated], chosen_pair[repeated]


class Grammar:
    """The symbols that stand for two or more words of ``words`` (numbers) in the texts ``offsets``.

    For each symbol: ``first`` (a place where its words stand), ``left`` (words before its joint) and
    ``size``; and as pairs ``used``, ``place`` all places where a symbol was put in."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        symbols, place, size = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
        ends = np.zeros(len(words), bool)
        ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
        terminals = next_symbol = int(symbols.max()) + 1 if len(symbols) else 0
        found: list[tuple[np.ndarray, ...]] = []
        used, places, repeats = [], [], True
        while not ends.all():
            joined = ~ends[:-1]
            if repeats:
                chosen, pair = _frequent_pairs(symbols, joined)
                repeats = len(chosen) * _LEAST_GAIN > len(symbols)
            if not repeats:
                heads = np.flatnonzero(np.concatenate(([True], ends[:-1])))
                turn = np.arange(len(symbols)) - np.repeat(heads, np.diff(np.append(heads, len(symbols))))
                chosen = np.flatnonzero(joined & (turn[:-1] % 2 == 0))
                pair = np.arange(len(chosen))
            numbers = np.zeros(int(pair.max()) + 1, np.int64)
            numbers[pair] = 1
            known = np.cumsum(numbers) - 1
            new = known[pair]
            one = np.zeros(int(known[-1]) + 1, np.int64)
            one[new] = chosen  # any place of a symbol serves, as its words are the same everywhere
            found.append((place[one], size[one], size[one] + size[one + 1]))
            used.append(new + next_symbol - terminals)
            places.append(place[chosen])
            symbols[chosen] = new + next_symbol
            size[chosen] += size[chosen + 1]
            ends[chosen] = ends[chosen + 1]
            next_symbol += len(one)
            stay = np.ones(len(symbols), bool)
            stay[chosen + 1] = False
            symbols, place, size, ends = symbols[stay], place[stay], size[stay], ends[stay]
        flat = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        self.first, self.left, self.size = (flat([f[k] for f in found]) for k in range(3))
        self.used, self.place = flat(used), flat(places)


def _agreeing(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words agree one after another from ``a[k]`` and ``b[k]`` on, at most ``most[k]``."""
    agreed = np.zeros(len(a), np.int64)
    going, width = np.flatnonzero(most > 0), 4
    while len(going):
        ahead = agreed[going, None] + np.arange(width)
        inside = ahead < most[going, None]
        ahead = np.where(inside, ahead, 0) * step
        same = (words[a[going, None] + ahead] == words[b[going, None] + ahead]) & inside
        more = np.where(same.all(axis=1), width, same.argmin(axis=1))
        agreed[going] += more
        going = going[more == width]
        width = min(2 * width, max(4, (1 << 20) // max(1, len(going))))
    return agreed


def _runs_across_joints(words: np.ndarray, grammar: Grammar, shortest: int, periods: int) -> np.ndarray:
    """Rows (symbol, start from the symbol's first word, length, period) of the runs across each joint."""
    joint, right = grammar.first + grammar.left, grammar.size - grammar.left
    found = [np.zeros((0, 4), np.int64)]
    # by side: the reach of the last repeating stretch beside a joint and its period, whose multiples say nothing new
    reach, known = np.zeros((2, len(joint)), np.int64), np.ones((2, len(joint)), np.int64)
    for low in (1 << k for k in count()):
        some = np.flatnonzero(grammar.size >= max(shortest, periods * low))
        if len(some) == 0:
            return np.concatenate(found)
        for side, room, other_room, step in ((0, grammar.left, right, -1), (1, right, grammar.left, 1)):
            high = np.minimum(np.minimum(2 * low - 1, grammar.size[some] // periods), room[some] // 2)
            fits = high >= low
            todo, counts = some[fits], (high - low + 1)[fits]
            cuts = np.searchsorted(np.cumsum(counts), np.arange(0, counts.sum() + CANDIDATES, CANDIDATES), "right")
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                symbol, period = np.repeat(todo[a:b], counts[a:b]), ranges(np.full(b - a, low), counts[a:b])
                edge = joint[symbol] - (side == 0)  # the word beside the joint
                likely = words[edge] == words[edge + step * period]
                symbol, period, edge = symbol[likely], period[likely], edge[likely]
                new = (2 * period > reach[side, symbol]) | (period % known[side, symbol] != 0)
                symbol, period, edge = symbol[new], period[new], edge[new]
                along = _agreeing(words, edge, edge + step * period, room[symbol] - period, step)
                twice = along >= period
                symbol, period, edge, along = symbol[twice], period[twice], edge[twice], along[twice]
                reach[side, symbol], known[side, symbol] = along + period, period
                beyond = _agreeing(words, edge - step, edge - step + step * period, other_room[symbol], -step)
                length = along + period + beyond
                before = np.where(side == 0, along + period, beyond)
                run = (beyond > 0) & (length >= np.maximum(shortest, periods * period))
                found.append(np.stack((symbol, grammar.left[symbol] - before, length, period), axis=1)[run])


def find_runs(words: np.ndarray, offsets: np.ndarray, shortest: int = SHORTEST, periods: int = PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, in order of start and period.

    ``words`` are non-negative numbers; no run reaches across the texts' ``offsets``."""
    if periods < 4:
        raise ValueError("a run needs four periods or more to have two of them beside a joint")
    grammar = Grammar(words, offsets)
    runs = _runs_across_joints(words, grammar, shortest, periods)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    first, last = (np.searchsorted(runs[:, 0], grammar.used, side) for side in ("left", "right"))
    own = ranges(first, last - first)
    start = runs[own, 1] + np.repeat(grammar.place, last - first)
    length, period = runs[own, 2], runs[own, 3]
    # of one period, an interval inside another is a part that the end of a symbol cut off
    order = np.lexsort((-length, start, period))
    start, length, period = start[order], length[order], period[order]
    end = start + length + period * (len(words) + 1)
    whole = np.ones(len(end), bool)
    whole[1:] = end[1:] > np.maximum.accumulate(end)[:-1]
    start, length, period = start[whole], length[whole], period[whole]
    # a multiple of a run's period has the same interval
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return np.stack((start[order], length[order], period[order]), axis=1)


def _collapsed(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, last: np.ndarray, by_text: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    text = np.repeat(np.arange(len(by_text) - 1), np.diff(by_text))[kept]
    first, last = first[kept], last[kept]
    followed = np.flatnonzero(text[1:] == text[:-1])
    change = np.zeros(len(data) + 2, np.int8)
    change[first] += 1
    change[last + 1] -= 1
    stay = np.cumsum(change, dtype=np.int8)[: len(data)] > 0
    data = data.copy()
    data[last[followed] + 1] = 0x20  # the separator behind a word that another one follows
    stay[last[followed] + 1] = True
    ends = np.concatenate(([0], np.cumsum(stay)))[offsets]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[stay])])


def periodic_runs(
    docs: DataFrame, shortest: int = SHORTEST, periods: int = PERIODS, doc_id: str = "doc_id", text: str = "text", keep: dict[str, Column] | None = None
) -> DataFrame:
    """``doc_id``, ``runs``, ``collapsed`` and the columns ``keep`` of every row of ``docs``.

    Words are runs of characters other than ASCII white space and compare exactly.  A run is a longest
    stretch with its smallest period, at least ``shortest`` words and ``periods`` periods long; ``runs``
    lists start (word number from 0), length and period.  ``collapsed`` holds the words of the text, one
    space apart, without those that a run repeats after its first period.  Null and empty texts have no
    run and an empty ``collapsed``."""

    def search(texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(texts)
        first, last = word_spans(data, offsets)
        hashes, by_text = word_hashes(data, offsets, fold_case=False)
        words = np.unique(hashes, return_inverse=True)[1] if len(hashes) else np.zeros(0, np.int64)
        start, length, period = find_runs(words, by_text, shortest, periods).T
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change)[:-1] == 0
        owner = np.searchsorted(by_text, start, "right") - 1
        listed = pa.StructArray.from_arrays([pa.array(start - by_text[owner]), pa.array(length), pa.array(period)], fields=[pa.field(f.name, pa.int64(), False) for f in RUN])
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, by_text).astype(np.int32)), listed, type=pa.list_(pa.field("element", listed.type, False)))
        return [runs, _collapsed(data, offsets, first, last, by_text, kept)]

    added = {"runs": T.ArrayType(RUN, False), "collapsed": T.StringType()}
    return add_text_columns(docs, text, {"doc_id": F.col(doc_id), **(keep or {})}, added, search)
