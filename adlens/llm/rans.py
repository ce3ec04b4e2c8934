"""Range asymmetric numeral system for token ids, in numpy.

A frequency table is shared by the blocks of a segment.  A block interleaves
up to 1024 coder states over one stream of 32-bit words: state k codes tokens
k, k + lanes, k + 2 lanes and so on, so a step handles all states at once.
Each block keeps its end states and a checksum of its stream, and can be
decoded without the others.
"""

from __future__ import annotations

import zlib

import numpy as np

LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
BLOCK_TOKENS = 1 << 20
MOST_LANES = 1024


class Table:
    """Symbols and their frequencies, which add up to a power of two."""

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        self.symbols = symbols
        self.bits = max(12, len(symbols).bit_length() + 2)
        total = 1 << self.bits
        share = np.maximum(1, (counts * (total / counts.sum())).astype(np.int64))
        over = int(share.sum()) - total
        largest = np.argsort(-share, kind="stable")
        if over < 0:
            share[largest[0]] -= over
        for i in largest:
            if over <= 0:
                break
            cut = min(over, int(share[i]) // 2)
            share[i] -= cut
            over -= cut
        self._index(share)

    def _index(self, share: np.ndarray) -> None:
        self.share = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)

    def to_bytes(self) -> bytes:
        return zlib.compress(np.concatenate([self.symbols, self.share.astype(np.int64)]).astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Table:
        both = np.frombuffer(zlib.decompress(data), "<u4").astype(np.int64)
        table = cls.__new__(cls)
        table.symbols = both[: len(both) // 2]
        table._index(both[len(both) // 2:])
        table.bits = int(both[len(both) // 2:].sum()).bit_length() - 1
        return table


def encode_block(places: np.ndarray, table: Table) -> dict:
    """One block from the tokens' places in the table's symbols."""
    count = len(places)
    lanes = int(np.clip(count // 256, 1, MOST_LANES))
    steps = -(-count // lanes)
    grid = np.full(steps * lanes, places[0])
    grid[:count] = places
    grid = grid.reshape(steps, lanes)
    bits = np.uint64(table.bits)
    state = np.full(lanes, LOW)
    words = []
    for row in grid[::-1]:
        share = table.share[row]
        full = state >= share << (np.uint64(63) - bits)
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> WORD, state)
        turn = state // share
        state = (turn << bits) + (state - turn * share) + table.start[row]
    stream = np.concatenate(words[::-1]).tobytes()
    states = state.astype("<u8").tobytes()
    return {"n": count, "states": states, "words": stream, "crc": zlib.crc32(stream, zlib.crc32(states))}


def decode_block(block: dict, table: Table, slots: np.ndarray) -> np.ndarray:
    """The block's tokens; ``slots`` is ``table_slots(table)``."""
    if zlib.crc32(block["words"], zlib.crc32(block["states"])) != block["crc"]:
        raise ValueError("a token block does not match its checksum")
    state = np.frombuffer(block["states"], "<u8").astype(np.uint64)
    words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
    steps = -(-block["n"] // len(state))
    out = np.empty((steps, len(state)), np.int64)
    bits, rest, at = np.uint64(table.bits), np.uint64((1 << table.bits) - 1), 0
    for row in out:
        slot = state & rest
        row[:] = place = slots[slot]
        state = table.share[place] * (state >> bits) + slot - table.start[place]
        low = np.flatnonzero(state < LOW)
        state[low] = (state[low] << WORD) | words[at: at + len(low)]
        at += len(low)
    return table.symbols[out.ravel()[: block["n"]]]


def table_slots(table: Table) -> np.ndarray:
    """The symbol's place for each value of a state's low bits."""
    return np.repeat(np.arange(len(table.symbols)), table.share.astype(np.int64))


def encode(ids: np.ndarray) -> tuple[bytes, list[dict]]:
    """A segment's table and blocks.

    Ids number the entries of a vocabulary, so there is room for a count of each.
    """
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places = (np.cumsum(counts > 0) - 1)[ids]
    table = Table(symbols, counts[symbols])
    return table.to_bytes(), [encode_block(places[a: a + BLOCK_TOKENS], table) for a in range(0, len(ids), BLOCK_TOKENS)]


def decode(table: bytes, coded: list[dict]) -> np.ndarray:
    """The ids of ``encode``."""
    read = Table.from_bytes(table)
    slots = table_slots(read)
    return np.concatenate([decode_block(b, read, slots) for b in coded])
