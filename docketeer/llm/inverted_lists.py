"""Inverted lists on their way between tasks, packed into a few rows for each task instead of one a posting."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from .forest import merge_links, new_forest, roots_of

PACKED = "part int, keys binary, owners binary"
COMPARED = 1000  # owners of one key that are compared in pairs
_HELD = 1_000_000  # links gathered before they are merged


def pack_lists(keys: list[np.ndarray], owners: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """One row for each of ``parts`` with its 64-bit keys and their owners; a key always has the same part."""
    all_keys, all_owners = np.concatenate(keys), np.concatenate(owners)
    part = (all_keys % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    cut = lambda x: pa.array([x[order[a:b]].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), cut(all_keys), cut(all_owners)], ["part", "keys", "owners"])


def unpack_lists(batches: Iterable[pa.RecordBatch], kind: np.dtype | type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """All keys and owners (of type ``kind``) of the parts that a task reads."""
    rows = [(k, o) for b in batches for k, o in zip(b.column("keys").to_pylist(), b.column("owners").to_pylist())]
    return np.frombuffer(b"".join(k for k, _ in rows), np.uint64), np.frombuffer(b"".join(o for _, o in rows), kind)


def list_forest(keys: np.ndarray, owners: np.ndarray, marks: np.ndarray, alike: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
    """Links ``a``, ``b`` that connect the owners of each key whose ``marks`` are ``alike``, given the bits in
    which two of them differ; at most one link for each owner.

    Owners of a key that has more than ``COMPARED`` of them are all connected, whatever their marks."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    order = order[np.lexsort((owners[order], keys[order]))]
    once = np.ones(len(order), bool)  # several tasks may have sent the same owner
    once[1:] = (keys[order[1:]] != keys[order[:-1]]) | (owners[order[1:]] != owners[order[:-1]])
    order = order[once]
    keys, marks = keys[order], marks[order]
    ids, rows = np.unique(owners[order], return_inverse=True)
    forest = new_forest(len(ids))
    found, held = [], 0
    first, distance = np.arange(len(keys)), 0
    while len(first):
        distance += 1
        first = first[: np.searchsorted(first, len(keys) - distance)]
        first = first[keys[first] == keys[first + distance]]
        if distance < COMPARED:
            near = first[alike(marks[first] ^ marks[first + distance])]
            found.append((near, near + distance))
        else:
            near = np.flatnonzero(np.isin(keys[:-1], keys[first]) & (keys[1:] == keys[:-1]))
            found.append((near, near + 1))
            first = first[:0]
        held += len(near)
        if held >= _HELD or not len(first):
            merge_links(forest, *(rows[np.concatenate(side)] for side in zip(*found)))
            found, held = [], 0
    roots = roots_of(forest)
    linked = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])
