"""Word tokenization and n-gram hashing for a slice of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from dwellmark.llm.batches import (
    sizes_to_offsets,
    dictionary_encode,
    from_bytes,
    offsets_to_group_ids,
    to_bytes,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB

# N-grams of up to this many words are hashed term by term; longer ones use prefix sums. Both give the same result.
SHORT_RUN = 8


class Words:
    """Texts tokenized on ASCII whitespace. String operations run once per distinct word, on the vocabulary `spellings`.

    For each word, `codes` is its index in `spellings`, `docs` its text index, and `starts` and `ends` its byte offsets
    in that text. The words of text `n` span the index range [`bounds[n]`, `bounds[n + 1]`).
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_bytes(texts)
        in_word = (data != 32) & ((data < 9) | (data > 13))
        continues_word = np.concatenate([[False], in_word]) & np.concatenate(
            [in_word, [False]]
        )
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.spellings, self.codes = dictionary_encode(
            from_bytes(data[in_word], sizes_to_offsets(ends - starts))
        )
        self.bounds = np.searchsorted(starts, text_offsets)
        self.docs = offsets_to_group_ids(self.bounds)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(self.bounds))
        self.starts = np.subtract(starts, base_offsets, out=starts)
        self.ends = np.subtract(ends, base_offsets, out=ends)

    def hashes(self) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each word."""
        data, offsets = to_bytes(self.spellings)
        # Most words are ASCII and can be lowercased in bulk. Words never contain a space, so it is a safe delimiter.
        casefolded = (
            np.insert(data, offsets[1:-1], ord(" ")).tobytes().lower().split(b" ")
        )
        for i in np.flatnonzero(np.maximum.reduceat(data, offsets[:-1]) > 127).tolist():
            casefolded[i] = casefolded[i].decode(errors="replace").casefold().encode()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, casefolded), np.uint64, len(self.spellings)
        ).take(self.codes)

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of each n-gram that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self.docs)) + ngram_size <= self.bounds[1:][self.docs]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word `values` for each text."""
        return np.bincount(self.docs, values, len(self.bounds) - 1).astype(np.float64)


def permute_hashes(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded pseudorandom permutation (SplitMix64) to 64-bit integers."""
    values = values + np.uint64(GOLDEN * (seed + 1) % 2**64)
    shifted = np.empty_like(values)
    for shift, multiplier in ((30, FIRST_MULTIPLIER), (27, SECOND_MULTIPLIER)):
        values ^= np.right_shift(values, shift, out=shifted)
        values *= np.uint64(multiplier)
    values ^= np.right_shift(values, 31, out=shifted)
    return values


def rolling_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a polynomial hash of the n-gram starting at each word. Hashes that run past a text's end are invalid."""
    padded = np.concatenate([hashes, np.zeros(ngram_size, np.uint64)])
    if ngram_size <= SHORT_RUN:
        sums = np.zeros(len(hashes), np.uint64)
        for offset in reversed(range(ngram_size)):
            sums *= np.uint64(GOLDEN)
            sums += padded[offset : offset + len(hashes)]
        return sums
    powers = np.full(len(padded), GOLDEN, np.uint64).cumprod()
    inverse_powers = np.full(len(hashes), pow(GOLDEN, -1, 2**64), np.uint64).cumprod()
    terms = padded * powers
    prefix_sums = terms.cumsum() - terms
    return (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]) * inverse_powers
