"""Compact windows: all passages of a text, grouped by their min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree over a text's shingle hashes, each node is the minimum hash of its subtree. Every passage that
lies within the subtree and contains the node has that hash as its min-hash, so one window represents all of them.
Subtrees too narrow for a passage are pruned, which leaves about two windows per passage length of text.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from dwellmark.llm.window_join import WINDOW_DTYPE
from dwellmark.llm.words import Words, rolling_hashes, permute_hashes

LOW_HALF = 0xFFFFFFFF

# Multiplying by this odd constant permutes positions invertibly. Breaking ties on the permuted position keeps the tree
# shallow for repetitive text.
TIE_BREAKER = 0x9E3779B1


class SignatureRanges(NamedTuple):
    """Ranges of minimum-length passages that share a signature, given by their first and last starting word index."""

    signatures: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def overlaps(self, other: Self) -> Self:
        """Intersect two sets of ranges over the same passages and combine their signatures."""
        firsts = np.union1d(self.firsts, other.firsts)
        lasts = np.union1d(self.lasts, other.lasts)
        return SignatureRanges(
            permute_hashes(self.signatures_at(firsts), seed=0)
            ^ other.signatures_at(firsts),
            firsts,
            lasts,
        )

    def signatures_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the signatures of the passages that start at the given word indices."""
        order = np.argsort(self.firsts)
        return self.signatures[
            order[np.searchsorted(self.firsts, word_indices, "right", order) - 1]
        ]


def cartesian_nodes(
    hashes: np.ndarray,
    positions: np.ndarray,
    lefts: np.ndarray,
    rights: np.ndarray,
    min_width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, level by level, the (left, centre, right) of every node whose subtree spans at least `min_width` hashes.

    One tree is built over each range from `lefts` to `rights` inclusive. `positions` is each hash's index in its range.
    """
    keys = np.append(hashes, np.uint64(0))
    keys &= ~np.uint64(LOW_HALF)
    keys[:-1] |= positions.astype(np.uint32) * np.uint32(TIE_BREAKER)
    while (is_wide_enough := rights - lefts + 1 >= min_width).any():
        lefts = lefts[is_wide_enough]
        rights = rights[is_wide_enough]
        min_keys = np.minimum.reduceat(
            keys, np.column_stack([lefts, rights + 1]).ravel()
        )[::2]
        centres = (
            lefts
            - positions[lefts]
            + (min_keys * pow(TIE_BREAKER, -1, 2**32) & LOW_HALF).astype(np.int64)
        )
        yield lefts, centres, rights
        lefts = np.column_stack([lefts, centres + 1]).ravel()
        rights = np.column_stack([centres - 1, rights]).ravel()


def min_hash_windows(
    docs: pa.RecordBatch, min_words: int, shingle_words: int, hashes: int
) -> np.ndarray:
    """Return the compact windows of a batch of documents for each of `hashes` hash functions."""
    words = Words(docs["text"])
    by_hash = _min_hash_ranges(words, min_words, shingle_words, range(hashes))
    return np.concatenate(
        [
            np.empty(0, WINDOW_DTYPE),
            *(_build_windows(docs, words, *ranges, min_words) for ranges in by_hash),
        ]
    )


def paired_windows(
    regions: pa.RecordBatch, min_words: int, shingle_words: int, seeds: range
) -> np.ndarray:
    """Intersect the compact windows of each pair of hash functions, combining both min-hashes into the signature."""
    words = Words(regions["text"])
    by_hash = list(_min_hash_ranges(words, min_words, shingle_words, seeds))
    paired = map(SignatureRanges.overlaps, by_hash[::2], by_hash[1::2])
    return np.concatenate(
        [
            np.empty(0, WINDOW_DTYPE),
            *(_build_windows(regions, words, *ranges, min_words) for ranges in paired),
        ]
    )


def verbatim_windows(regions: pa.RecordBatch, min_words: int) -> np.ndarray:
    """Return one window per minimum-length passage in `regions`, with a hash of all its words as the signature."""
    words = Words(regions["text"])
    firsts = words.run_starts(min_words)
    signatures = permute_hashes(
        rolling_hashes(words.hashes(), min_words)[firsts], seed=0
    )
    return _build_windows(regions, words, signatures, firsts, firsts, min_words)


def shingle_windows(
    regions: pa.RecordBatch, shingle_words: int, part: int, parts: int
) -> np.ndarray:
    """Return a window from each shingle to its region's `stop`, for signatures in hash partition `part` of `parts`."""
    words = Words(regions["text"])
    firsts = words.run_starts(shingle_words)
    signatures = shingle_signatures(words, shingle_words)
    firsts = firsts[(signatures[firsts] >> 32) % parts == part]
    windows = np.empty(len(firsts), WINDOW_DTYPE)
    row_indices = words.docs[firsts]
    windows["signature"], windows["doc_id"] = (
        signatures[firsts],
        regions["doc_id"].to_numpy()[row_indices],
    )
    windows["start"] = regions["start"].to_numpy()[row_indices] + words.starts[firsts]
    windows["until"] = windows["stop"] = regions["stop"].to_numpy()[row_indices]
    return windows


def shingle_signatures(words: Words, shingle_words: int) -> np.ndarray:
    """Return the signature of the shingle starting at each word. It is invalid if the shingle crosses a text's end."""
    return permute_hashes(rolling_hashes(words.hashes(), shingle_words), seed=0)


def _min_hash_ranges(
    words: Words, min_words: int, shingle_words: int, seeds: range
) -> Iterator[SignatureRanges]:
    """For each seed, yield all minimum-length passages grouped by min-hash. Yield nothing if no text is long enough."""
    shingles = rolling_hashes(words.hashes(), shingle_words)
    width = min_words - shingle_words + 1
    positions = np.arange(len(shingles)) - words.bounds[words.docs]
    for seed in seeds:
        hashes = permute_hashes(shingles, seed)
        if nodes := list(
            cartesian_nodes(
                hashes,
                positions,
                words.bounds[:-1],
                words.bounds[1:] - shingle_words,
                width,
            )
        ):
            lefts, centres, rights = map(np.concatenate, zip(*nodes))
            firsts = np.maximum(lefts, centres - width + 1)
            lasts = np.minimum(centres, rights - width + 1)
            yield SignatureRanges(hashes[centres], firsts, lasts)


def _build_windows(
    batch: pa.RecordBatch,
    words: Words,
    signatures: np.ndarray,
    firsts: np.ndarray,
    lasts: np.ndarray,
    min_words: int,
) -> np.ndarray:
    """Build windows for minimum-length passages starting at words `firsts` to `lasts`, offset by each row's `start`."""
    windows = np.empty(len(firsts), WINDOW_DTYPE)
    row_indices = words.docs[firsts]
    offsets = batch["start"].to_numpy()[row_indices]
    windows["signature"], windows["doc_id"] = (
        signatures,
        batch["doc_id"].to_numpy()[row_indices],
    )
    windows["start"], windows["until"] = (
        offsets + words.starts[firsts],
        offsets + words.starts[lasts + 1],
    )
    windows["stop"] = offsets + words.ends[lasts + min_words - 1]
    return windows
