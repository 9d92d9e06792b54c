"""Build one shard of an impact-ordered index and run exact score-at-a-time search over it."""

import numpy as np
import pyarrow as pa

from dwellmark.llm.batches import sizes_to_offsets, offsets_to_group_ids

# A segment lists the rows that share a value (the impact) in one dimension. Segments are sorted by descending absolute
# impact, and `postings` concatenates their row indices. `vectors` is the forward index, used for rescoring.
SHARD_ARRAYS = ("ids", "vectors", "impacts", "dimensions", "segment_sizes", "postings")
SHARD_SCHEMA = ", ".join(
    [
        "shard int",
        *(f"{name} array<long>" for name in SHARD_ARRAYS[:-1]),
        "postings array<int>",
    ]
)
RESULT_SCHEMA = "query_id long, vec_id long, score long"

QUERIES_PER_PASS = 64

# A search terminates early once at most this many times k rows can still be in the top k.
RESCORED_PER_RESULT = 8


def dense(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to the rows of a dense matrix, zero-padding the shorter ones."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def indexed_shard(rows: pa.Table) -> pa.Table:
    """Index the `vec_id` and `vector` columns of one `shard`, returning a single `SHARD_SCHEMA` row."""
    rows = rows.sort_by("vec_id")
    matrix = dense(rows["vector"])
    dimensions, row_indices = np.nonzero(matrix.T)
    impacts = matrix[row_indices, dimensions]
    order = np.argsort(-2 * np.abs(impacts) + (impacts < 0), kind="stable")
    impacts = impacts[order]
    dimensions = dimensions[order]
    starts = np.flatnonzero(
        (np.diff(impacts, prepend=0) != 0) | (np.diff(dimensions, prepend=-1) != 0)
    )
    arrays = {
        "ids": rows["vec_id"].to_numpy(),
        "vectors": matrix.ravel(),
        "impacts": impacts[starts],
        "dimensions": dimensions[starts],
        "segment_sizes": np.diff(starts, append=len(impacts)),
        "postings": row_indices[order].astype(np.int32),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], **list_columns})


class Shard:
    """An index shard loaded for searching.

    Segments are processed in tiers, each of which halves the maximum remaining impact. A tier's postings are stored as
    a matrix, so one matrix product updates the accumulators of many queries. Each tier also stores every row's residual
    norm over the later tiers, which bounds their contribution to the score (Cauchy-Schwarz).
    """

    def __init__(self, shard_table: pa.Table):
        arrays = {name: shard_table[name][0].values.to_numpy() for name in SHARD_ARRAYS}
        self.ids = arrays["ids"]
        self.vectors = arrays["vectors"].reshape(
            len(self.ids), len(arrays["vectors"]) // len(self.ids)
        )
        segments = offsets_to_group_ids(sizes_to_offsets(arrays["segment_sizes"]))
        impacts = arrays["impacts"][segments].astype(np.float64)
        dimensions = arrays["dimensions"][segments]
        postings = arrays["postings"]
        self.longest = np.sqrt(np.bincount(postings, impacts**2, 1).max())

        starts = [0, *np.flatnonzero(np.diff(np.frexp(impacts)[1])) + 1]
        self.tiers = []
        for start, stop in zip(starts, [*starts[1:], len(impacts)]):
            tier = np.zeros(self.vectors.shape[::-1])
            tier[dimensions[start:stop], postings[start:stop]] = impacts[start:stop]
            self.tiers.append(
                (
                    tier,
                    np.sqrt(
                        np.bincount(postings[stop:], impacts[stop:] ** 2, len(self.ids))
                    ),
                )
            )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool
    ) -> pa.Table:
        """Return the top k rows of this shard for each query."""
        num_dims = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :num_dims], [(0, 0), (0, max(num_dims - queries.shape[1], 0))]
        )
        results = []
        for start in range(0, len(queries), QUERIES_PER_PASS):
            ids = query_ids[start : start + QUERIES_PER_PASS]
            batch = queries[start : start + QUERIES_PER_PASS]
            is_excluded = (ids[:, None] == self.ids) & skip_own_id
            for query_id, query, is_candidate in zip(
                ids, batch, self.possible_members(batch, is_excluded, k)[0]
            ):
                rows = np.flatnonzero(is_candidate)
                scores = self.vectors[rows] @ query
                top_k = np.argsort(-scores, kind="stable")[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        self.ids[rows[top_k]],
                        scores[top_k],
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))),
            names=["query_id", "vec_id", "score"],
        )

    def possible_members(
        self, queries: np.ndarray, is_excluded: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's mask of top-k candidates at termination, and the number of tiers it read.

        Pruning is exact: a row is dropped only if its upper bound is below the lower bounds of k other rows.
        """
        is_candidate = ~is_excluded
        tiers_read = np.zeros(len(queries), int)
        if len(self.ids) <= k:
            return is_candidate, tiers_read
        active = np.arange(len(queries))
        weights = queries.astype(np.float64)
        accumulators = np.where(is_excluded, -np.inf, 0.0)
        for tier, residual_norms in self.tiers:
            accumulators += weights @ tier
            # The second term allows for rounding error in sums too large to represent exactly as a double.
            slack = np.linalg.norm(weights, axis=1)[:, None] * (
                residual_norms + 1e-9 * self.longest
            )
            lower_bounds = accumulators - slack
            lower_bounds.partition(-k, axis=1)
            remaining = (
                np.add(accumulators, slack, out=slack) >= lower_bounds[:, -k, None]
            )
            is_candidate[active] &= remaining
            tiers_read[active] += 1
            still_active = np.count_nonzero(remaining, axis=1) > RESCORED_PER_RESULT * k
            if not still_active.all():
                active = active[still_active]
                weights = weights[still_active]
                accumulators = accumulators[still_active]
        return is_candidate, tiers_read
