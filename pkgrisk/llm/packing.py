"""Packing documents into token sequences of a fixed length with as little padding as possible."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .textarrays import chunks

#: Shorter pieces that are packed together. Each such group leaves at most about one sequence half empty.
GROUP_PIECES = 20_000

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's special token. A text that holds it gets its id.
SPECIAL = {"<|endoftext|>": 50256}

#: Runs of white space on which the fast splitter would exhaust its stack.
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")


@cache
def _fast_encoding(ranks_path: str):
    """The vocabulary read from its rank file, once in each worker."""
    import tiktoken

    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@cache
def _tokenizer(path: str):
    """The same vocabulary in the library that defines the ids; slower, but it takes any text."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, ranks_path: str) -> list[int]:
    """Token ids of a text, as the tokenizer file beside the rank file gives them without added special tokens."""
    if len(text) >= 100_000 and LONG_SPACE.search(text):
        return _tokenizer(str(Path(ranks_path).with_suffix(".json"))).encode(text, add_special_tokens=False).ids
    return _fast_encoding(ranks_path).encode(text, allowed_special="all")


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each length, given in falling order: always the fullest sequence with room.

    A segment tree over the possible remaining capacities counts the open sequences
    with each, so the tightest one is found in a number of steps that grows with the
    capacity's logarithm.
    """
    leaves = 1 << capacity.bit_length()
    count = [0] * (2 * leaves)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets, made = [], [], 0
    for length in lengths:
        node = leaves + length
        while node > 1 and not count[node]:
            # the next subtree to the right holds the next larger capacities
            while node > 1 and node & 1:
                node >>= 1
            node = node + 1 if node > 1 else 0
        if node > 1:
            while node < leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
            room = node - leaves
            sequence = with_room[room].pop()
            while node:
                count[node] -= 1
                node >>= 1
        else:
            room, sequence, made = capacity, made, made + 1
        sequences.append(sequence)
        offsets.append(capacity - room)
        with_room[room - length].append(sequence)
        node = leaves + room - length
        while node:
            count[node] += 1
            node >>= 1
    return sequences, offsets


def _pack(batches: Iterator[pa.RecordBatch], ranks_path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Tokenize, cut and pack the documents of one task. Only pieces that wait for others are held."""
    made = TaskContext.get().partitionId() << 40
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def rows(pieces: list[tuple], sequences: list[int], offsets: list[int]) -> Iterator[pa.RecordBatch]:
        placed = [(*piece, made + sequence, offset) for piece, sequence, offset in zip(pieces, sequences, offsets)]
        for i in range(0, len(placed), 2000):
            columns = zip(*placed[i : i + 2000])
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=names)

    waiting: list[tuple] = []
    for batch in chunks(batches, "text"):
        full: list[tuple] = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.array([*token_ids(text or "", ranks_path), end_id], "<u4")
            for piece, stop in enumerate(range(len(ids) % capacity or capacity, len(ids) + 1, capacity)):
                start = max(stop - capacity, 0)
                row = (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
                (full if stop - start == capacity else waiting).append(row)
        yield from rows(full, list(range(len(full))), [0] * len(full))
        made += len(full)
        while len(waiting) >= GROUP_PIECES:
            group, waiting = waiting[:GROUP_PIECES], waiting[GROUP_PIECES:]
            group.sort(key=lambda row: -row[3])
            sequences, offsets = best_fit([row[3] for row in group], capacity)
            yield from rows(group, sequences, offsets)
            made += max(sequences) + 1
    if waiting:
        waiting.sort(key=lambda row: -row[3])
        yield from rows(waiting, *best_fit([row[3] for row in waiting], capacity))


def pack_documents(docs: DataFrame, ranks_path: str, *, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each document and its end, placed in sequences of at most ``capacity`` tokens.

    ``ranks_path`` names a file of byte-level token ranks, with the tokenizer's ``.json`` file
    beside it, which every executor has. Reads doc_id and text; other columns may have any
    name. Returns a row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before
    it), ``length``, ``ids`` (little-endian 32-bit integers), ``sequence_id`` and ``offset`` (its
    place there, without gaps). Only longer documents are cut, so that all pieces but the
    first are full and make a sequence each; the others are packed by best-fit decreasing,
    20,000 at a time.

    Every task packs what it reads, so nothing is shuffled and the ids are written once,
    as output. It leaves at most about one sequence half empty, which does not count with
    partitions of usual size; merge very small ones first.

    A null text is an empty one and has its end alone. Texts of any length are cut whole,
    with any run of white space. Rows that repeat are packed each time. An empty table
    gives an empty result.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(lambda b: _pack(b, ranks_path, capacity, end_id), schema)
