"""Score a block of listeners against a cell of items by matrix multiplication in a Spark task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Parallel arrays of listener indices, item indices and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

# Scores are rounded to this many decimals so that summation order does not affect ties.
SCORE_DECIMALS = 12

MATMUL_BATCH_ROWS = 512

# For terms shared by at least this fraction of pairs, a dense matmul is cheaper than index lookups.
COMMON_TERM_FRACTION = 1 / 64
MAX_COMMON_TERMS = 128
MAX_SCORES_PER_MATMUL = 1 << 23

# The dot product of two integer vectors with at most this norm fits in 16 bits.
QUANTIZED_NORM = 255

# Listeners and item weights per batch when computing upper bounds, sized to fit the CPU cache.
LISTENER_BATCH_SIZE = 256
WEIGHTS_PER_SUM = 1024

# Maximum number of items per bucket. A bucket is pruned as a whole, using its highest upper bound.
MAX_QUANTIZATION_SCALE_FACTOR = 64

# If a listener's candidates exceed this fraction of the items or weights, a full scan is cheaper.
MAX_CANDIDATE_FRACTION = 1 / 16
WEIGHTS_PER_SCORING_BATCH = 1 << 16


def top_n_items(listeners: pa.Table, items: pa.Table, n: int | None) -> pa.Table:
    """Return each listener's top ``n`` items (all if None) that score at least their ``floor``.

    Items in a listener's ``excluded`` list are skipped. Ties are broken by ascending ``item``.
    """
    items = items.sort_by("item")
    terms = np.unique(pc.list_flatten(items["terms"]).to_numpy())
    item_matrix = _dense(items, terms).T
    score_buffer = np.empty((min(MATMUL_BATCH_ROWS, len(listeners)), len(items)))
    results = []
    for batch in _split_into_batches(listeners):
        scores = np.matmul(
            _dense(batch, terms), item_matrix, out=score_buffer[: len(batch)]
        )

        excluded = pc.index_in(pc.list_flatten(batch["excluded"]), items["item"])
        rows = pc.list_parent_indices(batch["excluded"]).filter(excluded.is_valid())
        scores[rows.to_numpy(), excluded.drop_null().to_numpy()] = -np.inf

        rows, columns, top_scores = _top_n_above_threshold(
            scores, batch["floor"].to_numpy(), n or len(items)
        )
        pairs = {
            "user_id": batch["user_id"].take(rows),
            "item": items["item"].take(columns),
        }
        results.append(pa.table(pairs | {"score": top_scores.round(SCORE_DECIMALS)}))
    return pa.concat_tables(results)


def top_n_items_sparse(listeners: pa.Table, items: pa.Table, n: int) -> pa.Table:
    """Return each listener's top ``n`` items, for sparse vectors with little term overlap.

    Each row of ``listeners`` holds either a listener's vector or an ``item`` to exclude for them.
    Ties are broken by ascending ``item``.
    """
    has_vector = listeners["terms"].is_valid()
    user_vectors = listeners.filter(has_vector)
    rated = listeners.filter(pc.invert(has_vector))
    items = items.sort_by("item")
    results = [(np.int64([]), np.int64([]), np.float64([]))]
    if len(user_vectors) and len(items):
        excluded = _get_excluded_indices(user_vectors, items, rated)
        results += _top_n_with_pruning(user_vectors, items, excluded, n)
        remaining = np.setdiff1d(
            np.arange(len(user_vectors)),
            np.concatenate([result[0] for result in results]),
        )
        for row, scores in zip(
            remaining, _score_rows(user_vectors.take(remaining), items), strict=False
        ):
            scores[excluded[row]] = -np.inf
            top_indices = _top_n_indices(scores, n)
            results.append(
                (np.full(len(top_indices), row), top_indices, scores[top_indices])
            )
    rows, columns, top_scores = map(np.concatenate, zip(*results, strict=True))
    user_ids = user_vectors["user_id"].take(rows)
    item_ids = items["item"].take(columns)
    return pa.table(
        {
            "user_id": user_ids,
            "item": item_ids,
            "score": top_scores.round(SCORE_DECIMALS),
        }
    )


def sum_and_normalize_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the L2-normalized sum of each listener's vectors. Rows must be sorted by listener."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        user_runs, (terms, weights) = pc.run_end_encode(
            combined["user_id"]
        ), _flatten_sparse_vectors(combined)
        rows = np.arange(len(user_runs.values)).repeat(
            np.diff(user_runs.run_ends, prepend=0)
        )
        keys, groups = np.unique(
            rows.repeat(_vector_sizes(combined)) << 32 | terms, return_inverse=True
        )
        rows, terms, sums = (
            keys >> 32,
            keys.astype(np.int32),
            np.bincount(groups, weights),
        )

        offsets = np.searchsorted(rows, np.arange(len(user_runs.values) + 1))
        normalized = sums / np.sqrt(np.bincount(rows, sums**2))[rows]
        terms, sums, normalized = (
            pa.ListArray.from_arrays(offsets, v) for v in (terms, sums, normalized)
        )
        vectors = pa.record_batch(
            [user_runs.values, terms, normalized], names=batch.schema.names
        )
        yield vectors[:-1]
        # The last listener may continue in the next batch. Carry over only their partial sums.
        last_row = [column[-1:] for column in (user_runs.values, terms, sums)]
        carryover = [pa.record_batch(last_row, schema=batch.schema)]
    if carryover:
        yield vectors[-1:]


def _top_n_with_pruning(
    tastes: pa.Table, items: pa.Table, excluded: list[np.ndarray], n: int
) -> Iterator[Matches]:
    """Yield the top ``n`` matches for listeners whose upper bounds prune nearly all items.

    The minimum exact score of any ``n`` items is a threshold for the top ``n``, so only items whose
    upper bound reaches it need exact scoring. Listeners with no positive threshold or too many
    candidates (such as from ties) are skipped.
    """
    bucket_size = (
        min(len(items) // (4 * n), MAX_QUANTIZATION_SCALE_FACTOR) if n > 0 else 0
    )
    if not bucket_size:
        return
    item_vectors = _flatten_sparse_vectors(items)
    sizes = _vector_sizes(items)
    num_buckets = -(-len(items) // bucket_size)
    # Bounds are ordered by ascending item term count. Padding in the last buckets stays 0.
    item_order = np.argsort(sizes, kind="stable")
    item_positions = np.argsort(item_order)
    bounds = np.zeros((bucket_size * num_buckets, LISTENER_BATCH_SIZE), np.uint16)
    bucket_bounds = bounds.reshape(bucket_size, num_buckets, -1)

    quantized, item_scales = _quantize_up(items, same_scale=True)
    item_batches = list(
        _batch_by_vector_size(item_vectors[0], quantized, sizes, item_order)
    )
    vocab_size = 1 + max(
        item_vectors[0].max(initial=0),
        _flatten_sparse_vectors(tastes)[0].max(initial=0),
    )
    user_matrix = np.zeros((LISTENER_BATCH_SIZE, vocab_size))
    quantized_users = np.zeros((vocab_size, LISTENER_BATCH_SIZE), np.uint16)
    for offset in range(0, len(tastes), LISTENER_BATCH_SIZE):
        batch = tastes.slice(offset, LISTENER_BATCH_SIZE)
        (terms, weights), batch_rows = _flatten_sparse_vectors(batch), np.arange(
            len(batch)
        )
        user_rows = batch_rows.repeat(_vector_sizes(batch))
        user_matrix[user_rows, terms], (
            quantized_users[terms, user_rows],
            user_scales,
        ) = weights, _quantize_up(batch)
        for positions, item_terms, item_weights in item_batches:
            np.einsum(
                "it,itl->il",
                item_weights,
                quantized_users.take(item_terms, axis=0),
                out=bounds[positions],
            )
        for row in batch_rows:
            bounds[item_positions[excluded[offset + row]], row] = 0

        bucket_maxima = bucket_bounds.max(axis=0).T[batch_rows]
        rows = batch_rows.repeat(n)
        top_buckets = np.argpartition(bucket_maxima, -n)[:, -n:].ravel()
        positions = (
            bucket_bounds[:, top_buckets, rows].argmax(axis=0) * num_buckets
            + top_buckets
        )
        scores = _pairwise_dot_products(
            user_matrix, rows, item_vectors, sizes, item_order[positions]
        )
        thresholds = (
            np.where(bounds[positions, rows] > 0, scores, 0).reshape(-1, n).min(axis=1)
        )
        min_bounds = np.floor(
            (thresholds - 10.0**-SCORE_DECIMALS) * user_scales * item_scales[0]
        )

        rows, candidate_buckets = np.nonzero(
            (bucket_maxima >= min_bounds[:, None]) & (min_bounds[:, None] > 0)
        )
        is_candidate = bucket_bounds[:, candidate_buckets, rows] >= min_bounds[rows]
        is_candidate &= np.bincount(rows, is_candidate.sum(axis=0))[
            rows
        ] <= MAX_CANDIDATE_FRACTION * len(items)
        slots, pair_indices = np.nonzero(is_candidate)
        rows = rows[pair_indices]
        columns = item_order[slots * num_buckets + candidate_buckets[pair_indices]]
        within_limit = np.bincount(rows, sizes[columns])[
            rows
        ] <= MAX_CANDIDATE_FRACTION * len(quantized)
        rows = rows[within_limit]
        columns = columns[within_limit]
        yield _top_n_matches_per_row(
            offset + rows,
            columns,
            _pairwise_dot_products(user_matrix, rows, item_vectors, sizes, columns),
            n,
        )
        user_matrix[user_rows, terms] = quantized_users[terms, user_rows] = 0


def _quantize_up(
    vectors: pa.Table, same_scale: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Quantize absolute weights to uint16, rounding up. Return them with each vector's scale."""
    weights = np.abs(_flatten_sparse_vectors(vectors)[1])
    sizes = _vector_sizes(vectors)
    rows = np.arange(len(vectors)).repeat(sizes)
    norms = np.sqrt(np.bincount(rows, weights**2, len(vectors)))
    # Rounding up increases a vector's norm by less than the square root of its size.
    scales = (QUANTIZED_NORM - np.sqrt(sizes)) / np.where(norms > 0, norms, 1)
    if same_scale:
        scales[:] = scales.min()
    scales = scales.clip(min=0)
    return np.ceil(weights * scales[rows]).astype(np.uint16), scales


def _batch_by_vector_size(
    terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, order: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield slices of ``order`` covering equal-sized vectors, with term and weight matrices."""
    starts = (np.cumsum(sizes) - sizes)[order]
    runs = np.unique(sizes[order], return_index=True, return_counts=True)
    for size, run_start, count in zip(*runs, strict=True):
        batch_size = 1 + WEIGHTS_PER_SUM // (size + 1)
        for offset in range(run_start, run_start + count, batch_size):
            span = slice(offset, min(offset + batch_size, run_start + count))
            indices = starts[span, None] + np.arange(size)
            yield span, terms[indices].astype(np.intp), weights[indices]


def _pairwise_dot_products(
    tastes: np.ndarray,
    rows: np.ndarray,
    item_vectors: list[np.ndarray],
    sizes: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute the dot product of each given (``tastes`` row, item) pair, in bounded batches."""
    (terms, weights), ends, scores = item_vectors, np.cumsum(sizes), []
    splits = 1 + np.flatnonzero(
        np.diff(np.cumsum(sizes[columns]) // WEIGHTS_PER_SCORING_BATCH)
    )
    for listeners, items in zip(
        np.split(rows, splits), np.split(columns, splits), strict=True
    ):
        pair_indices = np.arange(len(items)).repeat(sizes[items])
        entry_indices = (
            np.arange(len(pair_indices))
            + (ends[items] - np.cumsum(sizes[items]))[pair_indices]
        )
        user_weights = tastes.take(
            (listeners * tastes.shape[1])[pair_indices] + terms[entry_indices]
        )
        scores.append(
            np.bincount(pair_indices, user_weights * weights[entry_indices], len(items))
        )
    return np.concatenate(scores)


def _top_n_matches_per_row(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, n: int
) -> Matches:
    """Return the ``n`` highest-scoring matches per row, breaking ties by ascending column."""
    order = np.lexsort((columns, -scores.round(SCORE_DECIMALS), rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < n]
    return rows[order], columns[order], scores[order]


def _score_rows(tastes: pa.Table, items: pa.Table) -> Iterator[np.ndarray]:
    """Yield each listener's scores for all items, using an inverted index for rare terms."""
    user_terms, user_weights = _flatten_sparse_vectors(tastes)
    item_terms, item_weights = _flatten_sparse_vectors(items)
    vocab_size = 1 + max(user_terms.max(initial=0), item_terms.max(initial=0))
    doc_freq = np.bincount(item_terms, minlength=vocab_size)
    pair_fractions = (
        np.bincount(user_terms, minlength=vocab_size)
        * doc_freq
        / (len(tastes) * len(items))
    )
    top_terms = np.sort(np.argsort(-pair_fractions)[:MAX_COMMON_TERMS])
    common_terms = top_terms[pair_fractions[top_terms] >= COMMON_TERM_FRACTION]
    is_rare = ~np.isin(np.arange(vocab_size), common_terms)

    item_matrix = _dense(items, common_terms).T
    items_by_term = _split_by_group(
        pc.list_parent_indices(items["terms"]).to_numpy(), item_terms, vocab_size
    )
    weights_by_term = _split_by_group(item_weights, item_terms, vocab_size)
    ends = np.cumsum(pc.list_value_length(tastes["terms"]).to_numpy())[:-1]
    user_vectors = zip(
        np.split(user_terms, ends), np.split(user_weights, ends), strict=True
    )
    batch_size = 1 + MAX_SCORES_PER_MATMUL // len(items)
    score_buffer = np.empty((min(batch_size, len(tastes)), len(items)))
    for offset in range(0, len(tastes), batch_size):
        batch = _dense(tastes.slice(offset, batch_size), common_terms)
        for scores in np.matmul(batch, item_matrix, out=score_buffer[: len(batch)]):
            terms, weights = next(user_vectors)
            if rare_terms := terms[is_rare[terms]].tolist():
                contributions = np.concatenate(
                    [weights_by_term[term] for term in rare_terms]
                )
                contributions *= np.repeat(
                    weights[is_rare[terms]], doc_freq[rare_terms]
                )
                np.add.at(
                    scores,
                    np.concatenate([items_by_term[term] for term in rare_terms]),
                    contributions,
                )
            yield scores


def _get_excluded_indices(
    tastes: pa.Table, items: pa.Table, rated: pa.Table
) -> list[np.ndarray]:
    """Return the indices of the items each listener has already rated."""
    rows = pc.index_in(rated["user_id"], tastes["user_id"], skip_nulls=True)
    pairs = pa.table(
        {"row": rows, "item": pc.index_in(rated["item"], items["item"])}
    ).drop_null()
    return _split_by_group(
        pairs["item"].to_numpy(), pairs["row"].to_numpy(), len(tastes)
    )


def _split_by_group(
    values: np.ndarray, groups: np.ndarray, size: int
) -> list[np.ndarray]:
    ends = np.cumsum(np.bincount(groups, minlength=size))
    return np.split(values[np.argsort(groups, kind="stable")], ends[:-1])


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` highest finite scores, breaking ties by ascending index."""
    # At least n scores reach the nth largest bucket maximum, so lower scores need no sorting.
    bucket_maxima = np.maximum.reduceat(
        scores, np.arange(0, len(scores), 1 + len(scores) // (4 * n + 1))
    )
    cutoff = (
        np.sort(bucket_maxima)[-n] - 10.0**-SCORE_DECIMALS
        if n <= len(bucket_maxima)
        else -np.inf
    )
    candidates = np.flatnonzero(scores >= cutoff)
    candidates = candidates[np.isfinite(scores[candidates])]
    return candidates[
        np.argsort(-scores[candidates].round(SCORE_DECIMALS), kind="stable")[:n]
    ]


def _flatten_sparse_vectors(vectors: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")]


def _vector_sizes(vectors: pa.Table) -> np.ndarray:
    return pc.list_value_length(vectors["terms"]).fill_null(0).to_numpy()


def _split_into_batches(rows: pa.Table) -> list[pa.Table]:
    return [
        rows.slice(offset, MATMUL_BATCH_ROWS)
        for offset in range(0, len(rows) or 1, MATMUL_BATCH_ROWS)
    ]


def _dense(vectors: pa.Table, terms: np.ndarray) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one column for each of ``terms``."""
    vector_terms, weights = _flatten_sparse_vectors(vectors)
    rows = pc.list_parent_indices(vectors["terms"]).to_numpy()
    in_vocab = np.isin(vector_terms, terms)
    matrix = np.zeros((len(vectors), len(terms)))
    matrix[rows[in_vocab], np.searchsorted(terms, vector_terms[in_vocab])] = weights[
        in_vocab
    ]
    return matrix


def _top_n_above_threshold(
    scores: np.ndarray, thresholds: np.ndarray, n: int
) -> Matches:
    """Return each row's top ``n`` matches with a finite score at or above the row's threshold."""
    cutoffs = thresholds
    if n < scores.shape[1]:
        bucket_starts = np.arange(0, scores.shape[1], 1 + scores.shape[1] // (16 * n))
        bucket_maxima = np.maximum.reduceat(scores, bucket_starts, axis=1)
        cutoffs = np.maximum(thresholds, np.partition(bucket_maxima, -n)[:, -n])
    candidates = np.flatnonzero(scores >= cutoffs[:, None] - 10.0**-SCORE_DECIMALS)
    (rows, columns), scores = np.divmod(candidates, scores.shape[1]), scores.take(
        candidates
    )
    is_valid = np.isfinite(scores) & (scores.round(SCORE_DECIMALS) >= thresholds[rows])
    return _top_n_matches_per_row(
        rows[is_valid], columns[is_valid], scores[is_valid], n
    )
