"""Vectorised byte-pair merging, with words first split at boundaries that no token can span."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from dwellmark.llm.batches import to_bytes

NO_MERGE = np.iinfo(np.int32).max

# A symbol is a byte value. This offset is added to a word's last byte if the vocabulary has an end-of-word suffix.
WORD_END = 256


def byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise a placeholder from U+0100 upwards."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(placeholders)
        for byte in range(256)
    ]


class Merges:
    """The merge rules of a byte-level vocabulary, stored as arrays.

    Two bytes that are not adjacent in any token can never be merged, so a word can be split between them without
    changing its tokens. The resulting fragments are merged independently, in vectorised passes.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        rules: Sequence[Sequence[str]],
        word_suffix: str,
    ):
        alphabet = byte_alphabet()
        symbols = alphabet + [char + word_suffix for char in alphabet if word_suffix]
        if not vocabulary.keys() >= set(symbols):
            raise ValueError("The vocabulary must have a token for every byte")
        self.word_end = WORD_END if word_suffix else 0
        self.symbol_ids = np.array([vocabulary[symbol] for symbol in symbols], np.int32)
        self.pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in rules],
            dtype=np.int64,
        )
        self.merged_ids = np.array(
            [vocabulary[left + right] for left, right in rules], np.int32
        )

        # Every adjacent symbol pair in a token lies at the boundary of one of the merges that built it.
        self.joinable = np.zeros((len(symbols), len(symbols)), bool)
        boundary_symbols = {symbol: (i, i) for i, symbol in enumerate(symbols)}
        for left, right in rules:
            if (
                left not in boundary_symbols
                or right not in boundary_symbols
                or left + right in boundary_symbols
            ):
                raise ValueError(
                    "Each merge must make a new token from two earlier ones"
                )
            (left_first, left_last), (right_first, right_last) = (
                boundary_symbols[left],
                boundary_symbols[right],
            )
            self.joinable[left_last, right_first] = True
            boundary_symbols[left + right] = left_first, right_last

    def fragments(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split non-empty words into fragments, returning the symbols, a fragment-start mask and the word offsets."""
        data, bounds = to_bytes(words)
        symbols = data.astype(np.int16)
        symbols[bounds[1:] - 1] += self.word_end
        is_start = ~self.joinable[np.roll(symbols, 1), symbols]
        is_start[bounds[:-1]] = True
        return symbols, is_start, bounds

    def encode(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each word as a list of token ids."""
        symbols, is_start, bounds = self.fragments(words)
        ids = self._merged(self.symbol_ids[symbols], is_start)
        token_starts = np.flatnonzero(ids >= 0)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_starts, bounds), ids[token_starts]
        )

    def _merged(self, ids: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Apply the merge rules and return the id of the token starting at each byte, or -1 if none starts there.

        Each pass applies every fragment's highest-priority rule throughout that fragment, and drops finished fragments
        from the working arrays.
        """
        result = np.full(len(ids), -1, np.int32)
        positions = np.arange(len(ids))
        ranks = self._ranks(ids, is_start, positions)
        while len(ids):
            starts = np.flatnonzero(is_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            is_active = min_ranks != NO_MERGE
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = ids[finished]

            left_indices = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            ids[left_indices] = self.merged_ids[ranks[left_indices]]
            is_active[left_indices + 1] = False
            ranks[left_indices] = ranks[left_indices - 1] = -1
            active = np.flatnonzero(is_active)
            ids = ids[active]
            is_start = is_start[active]
            positions = positions[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(ids, is_start, stale)
        return result

    def _ranks(
        self, ids: np.ndarray, is_start: np.ndarray, left_indices: np.ndarray
    ) -> np.ndarray:
        """Return the rank of the rule merging each given token with the next in its fragment, or `NO_MERGE`."""
        right_indices = np.where(left_indices + 1 < len(ids), left_indices + 1, 0)
        ranks = self.pairs.get_indexer(
            ids[left_indices].astype(np.int64) << 32 | ids[right_indices]
        )
        return np.where((ranks < 0) | is_start[right_indices], NO_MERGE, ranks).astype(
            np.int32
        )


def _drop_overlapping_pairs(left_indices: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in `aaa`, by keeping every other pair from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(left_indices, prepend=-2) > 1, left_indices, 0)
    )
    return left_indices[(left_indices - run_starts) & 1 == 0]
