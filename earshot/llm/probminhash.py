"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the
Jaccard Index of Probability Distributions" (2018).
"""

import numpy as np
import pyarrow as pa

from earshot.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets,
    segment_ids,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from earshot.llm.words import TokenizedTexts

SHINGLE_BITS = 48
MAX_TEXTS = 1 << (64 - SHINGLE_BITS)
MAX_ARRIVALS_PER_BATCH = 256
SHINGLES_PER_MATMUL = 4096


class ShingleBags:
    """The distinct shingles of up to 65,536 texts, weighted by their frequency in each text.

    A text shorter than the shingle size, including an empty one, is treated as a single shingle.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, shingle_size: int):
        if len(texts) > MAX_TEXTS:
            raise ValueError(f"at most {MAX_TEXTS} texts fit in one set of bags")
        words = TokenizedTexts(texts)
        short_rows = np.flatnonzero(words.counts < shingle_size)
        lengths = words.counts[short_rows]
        word_hashes = words.hashes[concat_ranges(words.bounds[short_rows], lengths)]
        text_hashes = segment_sums(
            mix64(word_hashes + concat_ranges(1, lengths).view(np.uint64)),
            offsets(lengths),
        )
        hashes = np.concatenate([words.windows(shingle_size)[1], text_hashes])
        rows = np.concatenate(
            [segment_ids(words.window_counts(shingle_size)), short_rows]
        )

        # Pack the text index into the high bits so a single sort groups by text and shingle.
        keys = np.sort(
            rows.view(np.uint64) << SHINGLE_BITS | hashes >> (64 - SHINGLE_BITS)
        )
        runs = run_bounds(keys)
        self.weights = np.diff(runs).astype(np.float64)
        self.rows = (keys[runs[:-1]] >> SHINGLE_BITS).view(np.int64)
        self.shingles = keys[runs[:-1]] & ((1 << SHINGLE_BITS) - 1)
        self.bounds = np.searchsorted(self.rows, np.arange(len(texts) + 1))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return one signature per text. Registers collide at the texts' probability Jaccard rate.

        Each shingle seeds a Poisson process with a rate equal to its weight, and each arrival is
        assigned to a random register. A register stores the shingle with the earliest arrival. A
        process stops once its time exceeds that of every register of its text, so n shingles need
        about n + m log m arrivals for m registers, instead of n times m.
        """
        min_times = np.full(len(self) * num_registers, np.inf)
        registers = np.zeros(len(min_times), np.uint64)
        shingles = self.shingles
        rates = self.weights
        rows = self.rows
        last_times, num_drawn = np.zeros(len(shingles)), 0
        while len(shingles):
            batch_size = min(num_drawn // 2 + 1, MAX_ARRIVALS_PER_BATCH)
            counters = np.arange(
                num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64
            )[:, None]
            bits = mix64(shingles + counters * GOLDEN_GAMMA)
            interarrivals = (
                -np.log(((bits >> 32).view(np.int64) + 0.5) * 2.0**-32) / rates
            )
            times = last_times + np.cumsum(interarrivals, axis=0)
            register_ids = rows * num_registers + (
                (bits & 0xFFFFFFFF) * num_registers >> 32
            ).view(np.int64)

            np.minimum.at(min_times, register_ids.ravel(), times.ravel())
            min_indices = np.flatnonzero(times == min_times[register_ids])
            registers[register_ids.ravel()[min_indices]] = shingles[
                min_indices % len(shingles)
            ]

            stop_times = min_times.reshape(-1, num_registers).max(axis=1)
            active = np.flatnonzero(times[-1] < stop_times[rows])
            shingles = shingles[active]
            rates = rates[active]
            rows = rows[active]
            last_times = times[-1, active]
            num_drawn = num_drawn + batch_size
        return registers.reshape(-1, num_registers)

    def band_keys(self, num_bands: int, rows_per_band: int) -> np.ndarray:
        """Return one LSH key per text and band, hashed from the band index and its registers."""
        registers = self.signatures(num_bands * rows_per_band).reshape(
            -1, num_bands, rows_per_band
        )
        keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(rows_per_band):
            keys = mix64(keys + registers[:, :, row])
        return keys.view(np.int64)

    def similarity(self, left_row: int, right_row: int) -> float:
        """Return two texts' exact probability Jaccard (standard Jaccard if no shingle repeats)."""
        left, right = (
            slice(*self.bounds[row : row + 2]) for row in (left_row, right_row)
        )
        indices = np.searchsorted(self.shingles[right][:-1], self.shingles[left])
        is_shared = self.shingles[right][indices] == self.shingles[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][indices[is_shared]]
        # Shingle i contributes 1 / sum of max(x[j] / x[i], y[j] / y[i]). After sorting by x / y,
        # the y term is the maximum for j <= i and the x term for j > i.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = self.weights[left].sum() - np.cumsum(x)
        y_prefix_sum = self.weights[right].sum() - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))

    def shares(self) -> np.ndarray:
        """Return the shingle weights normalized to sum to 1 within each text."""
        return self.weights / segment_sums(self.weights, self.bounds)[self.rows]

    def similarity_bounds(self) -> np.ndarray:
        """Return pairwise upper bounds on similarity, exact for texts with no repeated shingles.

        If shared shingles account for fractions a and b of two texts' weights, their probability
        Jaccard is at most ab / (a + b - ab). The fractions are computed as a matrix product.
        """
        order = np.argsort(self.shingles)
        doc_freqs = np.diff(run_bounds(self.shingles[order]))
        order = order[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        rows = self.rows[order]
        columns = segment_ids(doc_freqs)
        fractions = self.shares()[order]

        overlap = np.zeros((len(self), len(self)))
        for start in range(0, len(doc_freqs), SHINGLES_PER_MATMUL):
            width = min(SHINGLES_PER_MATMUL, len(doc_freqs) - start)
            batch = slice(*np.searchsorted(columns, [start, start + width]))
            weights = np.zeros((len(self), width))
            weights[rows[batch], columns[batch] - start] = fractions[batch]
            overlap += weights @ np.sign(weights).T
        product = overlap * overlap.T
        return np.divide(
            product, overlap + overlap.T - product, out=product, where=product > 0
        )
