"""Counting quotient filters: compact, mergeable multisets of fingerprints.

A fingerprint's high bits (the quotient) choose a run of slots, and a slot holds the
low bits (the remainder). Runs follow each other in the order of their quotients, and
remainders ascend within a run, so a filter lists its fingerprints in ascending order
and filters merge like sorted lists, without the documents and without loss. A
remainder that occurs more than once is followed by slots with the digits of its count.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class QuotientFilter(NamedTuple):
    """The slots of a filter and its marks, one bit each."""

    quotient_bits: int
    occupied: bytes  # by quotient: whether it has a run
    run_ends: bytes  # by slot: whether a run ends here
    digits: bytes  # by slot: whether it holds a digit of the count of the remainder before it
    slots: bytes


def _slot_type(remainder_bits: int) -> np.dtype:
    return np.dtype(f"<u{next(size for size in (1, 2, 4, 8) if remainder_bits <= 8 * size)}")


def _marks(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)


def build(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
    """A filter of distinct, ascending fingerprints of ``bits`` (up to 63) bits and their counts."""
    quotient_bits = min(len(fingerprints).bit_length(), bits)
    kind = _slot_type(bits - quotient_bits)
    slot_bits = 8 * kind.itemsize
    quotient = (fingerprints >> np.uint64(bits - quotient_bits)).astype(np.int64)
    remainder = fingerprints & np.uint64((1 << (bits - quotient_bits)) - 1)

    more = counts.astype(np.uint64) - np.uint64(1)
    places = range(0, 64, slot_bits)
    size = 1 + sum(((more >> np.uint64(place)) > 0).astype(np.int64) for place in places)
    end = np.cumsum(size)
    slots, digits = np.zeros(int(end[-1]) if len(end) else 0, kind), np.ones(int(end[-1]) if len(end) else 0, bool)
    slots[end - size], digits[end - size] = remainder.astype(kind), False
    for i, place in enumerate(places):
        long = size > i + 1
        slots[(end - size + i + 1)[long]] = (more[long] >> np.uint64(place)).astype(kind)

    occupied, run_ends = np.zeros(1 << quotient_bits, bool), np.zeros(len(slots), bool)
    occupied[quotient] = True
    last = np.ones(len(quotient), bool)
    last[:-1] = quotient[1:] != quotient[:-1]
    run_ends[end[last] - 1] = True
    packed = [np.packbits(x).tobytes() for x in (occupied, run_ends, digits)]
    return QuotientFilter(quotient_bits, *packed, slots.tobytes())


def items(one: QuotientFilter, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter, ascending, and their counts."""
    kind = _slot_type(bits - one.quotient_bits)
    slots = np.frombuffer(one.slots, kind).astype(np.uint64)
    quotients = np.flatnonzero(_marks(one.occupied, 1 << one.quotient_bits)).astype(np.uint64)
    run_ends, digits = _marks(one.run_ends, len(slots)), _marks(one.digits, len(slots))
    start = np.flatnonzero(~digits)
    run = (np.cumsum(run_ends) - run_ends)[start]
    fingerprints = quotients[run] << np.uint64(bits - one.quotient_bits) | slots[start]
    if not len(start):
        return fingerprints, np.zeros(0, np.uint64)
    place = np.arange(len(slots)) - np.repeat(start, np.diff([*start, len(slots)])) - 1
    shift = (np.maximum(place, 0) * 8 * kind.itemsize).astype(np.uint64)
    return fingerprints, np.add.reduceat(np.where(digits, slots << shift, np.uint64(0)), start) + np.uint64(1)


def add_equal(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort fingerprints and add the counts of equal ones."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    start = np.flatnonzero(np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]])[: len(fingerprints)])
    return fingerprints[start], np.add.reduceat(counts, start) if len(start) else counts


def merge(filters: Iterable[QuotientFilter], bits: int) -> QuotientFilter:
    """One filter with the contents of all."""
    lists = [items(one, bits) for one in filters]
    fingerprints, counts = (np.concatenate([np.zeros(0, np.uint64), *x]) for x in (zip(*lists) if lists else ([], [])))
    return build(*add_equal(fingerprints, counts), bits)
