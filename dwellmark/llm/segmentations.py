"""Forward-backward algorithm over all segmentations of words into subword pieces from a fixed vocabulary."""

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from dwellmark.llm.batches import sizes_to_offsets, cuts, offsets_to_group_ids, to_bytes

# Bytes of input words per lattice, small enough for each lattice to fit in the CPU cache.
LATTICE_BYTES = 64 * 1024


class Pieces:
    """A subword vocabulary stored as a byte trie. All single bytes are included, so every word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        pieces = list(
            dict.fromkeys(
                [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
            )
        )
        children, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self.size = len(pieces)
        self.edges = pd.Index(list(children), dtype=np.int64)
        self.piece_at = np.full(len(children) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))

    @classmethod
    def from_rank_file(cls, path: str) -> "Pieces":
        """Load a `.tiktoken` file, where each line holds a Base64-encoded piece followed by its rank."""
        with open(path, "rb") as rank_file:
            return cls(
                [
                    base64.b64decode(line.split()[0])
                    for line in rank_file
                    if line.strip()
                ]
            )

    def log_likelihoods(
        self, words: pa.Array, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Return a (word, model) matrix of log-likelihoods, marginalized over all segmentations."""
        result = np.empty((len(words), log_probabilities.shape[1]))
        for batch_slice, lattice in self._lattices(words):
            result[batch_slice] = lattice.forward(log_probabilities, lattice.pieces)[
                lattice.last_states
            ]
        return result

    def expected_counts(
        self,
        words: pa.Array,
        model_ids: np.ndarray,
        weights: np.ndarray,
        log_probabilities: np.ndarray,
    ) -> np.ndarray:
        """Return a (piece, model) matrix of expected counts, given a model and a weight for each word."""
        flat_log_probs = log_probabilities.reshape(-1, 1).astype(np.float64)
        counts = np.zeros(log_probabilities.size)
        for batch_slice, lattice in self._lattices(words):
            indices = (
                lattice.pieces * log_probabilities.shape[1]
                + model_ids[batch_slice][lattice.words]
            )
            alpha = lattice.forward(flat_log_probs, indices)[:, 0]
            beta = lattice.backward(flat_log_probs, indices)[:, 0]
            log_likelihood = alpha[lattice.last_states][lattice.words]
            posteriors = np.exp(
                alpha[lattice.tails]
                + flat_log_probs[indices, 0]
                + beta[lattice.heads]
                - log_likelihood
            )
            np.add.at(counts, indices, posteriors * weights[batch_slice][lattice.words])
        return counts.reshape(log_probabilities.shape)

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, "Lattice"]]:
        for batch_slice in cuts(pc.binary_length(words).to_numpy(), LATTICE_BYTES):
            yield batch_slice, Lattice(self, words[batch_slice])


class Lattice:
    """Segmentation lattice for a batch of words, with one arc per piece match. A word of n bytes has n + 1 states."""

    def __init__(self, vocabulary: Pieces, words: pa.Array):
        data, offsets = to_bytes(words)
        word_ids = offsets_to_group_ids(offsets)
        remaining_bytes = offsets[1:][word_ids] - np.arange(len(data))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            length = len(matches) + 1
            nodes = (
                vocabulary.edges.get_indexer(nodes << 8 | data[starts + length - 1]) + 1
            )
            piece_ids = vocabulary.piece_at[nodes]
            match_indices = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    starts[match_indices],
                    np.full(len(match_indices), length),
                    piece_ids[match_indices],
                )
            )
            active_indices = np.flatnonzero(
                (nodes > 0) & (remaining_bytes[starts] > length)
            )
            starts = starts[active_indices]
            nodes = nodes[active_indices]

        starts, lengths, self.pieces = map(np.concatenate, zip(*matches))
        self.words = word_ids[starts]
        self.tails, self.heads = starts + self.words, starts + self.words + lengths
        self.first_states = offsets[:-1] + np.arange(len(words))
        self.last_states = offsets[1:] + np.arange(len(words))

    def forward(self, log_weights: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return the log total path weight from a word's start to each state. Arcs use `log_weights[row_ids]`."""
        return self._sweep(
            log_weights, row_ids, self.first_states, self.tails, self.heads
        )

    def backward(self, log_weights: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return the log total path weight from each state to its word's end. Arcs use `log_weights[row_ids]`."""
        return self._sweep(
            log_weights, row_ids, self.last_states, self.heads, self.tails
        )

    def _sweep(
        self,
        log_weights: np.ndarray,
        row_ids: np.ndarray,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Accumulate path weights for all words, one depth at a time. Arcs from the same depth never share a target."""
        log_totals = np.full(
            (self.last_states[-1] + 1, log_weights.shape[1]), -np.inf, log_weights.dtype
        )
        log_totals[origins] = 0
        depths = np.abs(sources - origins[self.words])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        offsets = sizes_to_offsets(np.bincount(depths)).tolist()
        for start, end in zip(offsets, offsets[1:]):
            arcs = order[start:end]
            target_states = targets[arcs]
            incoming_weights = log_totals.take(
                sources[arcs], axis=0
            ) + log_weights.take(row_ids[arcs], axis=0)
            log_totals[target_states] = log_add_exp(
                log_totals.take(target_states, axis=0), incoming_weights
            )
        return log_totals


def log_add_exp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `np.logaddexp` using operations that NumPy vectorizes. At least one operand must be finite."""
    return np.maximum(left, right) + np.log(
        1 + np.exp(np.maximum(-np.abs(left - right), -50))
    )
