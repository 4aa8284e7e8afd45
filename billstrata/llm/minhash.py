"""One-permutation MinHash with optimal densification (Li, Owen and Zhang 2012; Shrivastava 2017) and LSH banding."""

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from billstrata.llm.batches import map_chunks
from billstrata.llm.shingles import (
    odd_multipliers,
    mix_hash64,
    shingle_hashes,
    split_words,
)

_MAX_ROWS_PER_BAND = 16


def choose_rows_per_band(similarity: float, bands: int, miss_rate: float) -> int:
    """Return the largest band size whose false negative rate at this Jaccard similarity is at most `miss_rate`."""
    rows_per_band = (
        floor(log(1 - miss_rate ** (1 / bands)) / log(similarity))
        if similarity < 1
        else _MAX_ROWS_PER_BAND
    )
    if rows_per_band < 1:
        raise ValueError(f"{bands} bands are too few for a similarity of {similarity}")
    return min(rows_per_band, _MAX_ROWS_PER_BAND)


class OnePermutationHasher:
    """Computes MinHash signatures from one hash per element, by binning the hash range and keeping each bin's minimum.

    Each empty bin probes the others in its own random order, which is fixed across sets, and copies the first
    non-empty one. The probability that two signatures agree in a bin then equals the sets' Jaccard similarity.
    """

    def __init__(self, bins: int) -> None:
        self.bins = bins
        random_keys = mix_hash64(np.arange(bins * bins, dtype=np.uint64)).reshape(
            bins, bins
        )
        np.fill_diagonal(random_keys, 0)
        # Entry (j, i) packs the rank of bin j in bin i's probe order with j, so the minimum identifies the bin to copy.
        probe_ranks = random_keys.argsort(axis=0).argsort(axis=0)
        self._probes = (probe_ranks * bins + np.arange(bins)[:, None]).astype(np.uint32)

    def signature(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Compute the signature of a non-empty set from its hashes, sorted in ascending order."""
        bin_indices = ((sorted_hashes >> 32) * self.bins >> 32).astype(np.intp)
        is_bin_minimum = np.concatenate(([True], bin_indices[1:] != bin_indices[:-1]))
        filled_bins = bin_indices[is_bin_minimum]
        minima = np.zeros(self.bins, np.uint64)
        minima[filled_bins] = sorted_hashes[is_bin_minimum]
        return minima[self._probes[filled_bins].min(axis=0) % self.bins]


def minhash_sketch(
    text: Column, shingle_words: int, bands: int, rows_per_band: int
) -> Column:
    """Return a struct of `n_shingles`, a 128-bit `fingerprint` of the shingle set, and LSH `buckets` (one per band).

    ASCII letters are lowercased first. The buckets are meaningless for a text with no words.
    """

    def make_sketcher():
        hasher = OnePermutationHasher(bands * rows_per_band)
        weights = odd_multipliers(bands * rows_per_band)

        def sketch_batch(texts: pa.Array) -> pa.Array:
            sizes = []
            fingerprints = []
            signatures = np.zeros((len(texts), hasher.bins), np.uint64)
            for row, hashes in enumerate(_iter_shingle_hash_sets(texts, shingle_words)):
                if len(hashes):
                    signatures[row] = hasher.signature(hashes)
                sizes.append(len(hashes))
                fingerprints.append(xxhash.xxh3_128_digest(hashes))
            bucket_keys = mix_hash64(
                (signatures * weights).reshape(-1, rows_per_band).sum(axis=1)
            ).view(np.int64)
            buckets = pa.ListArray.from_arrays(
                np.arange(len(texts) + 1, dtype=np.int32) * bands, bucket_keys
            )
            return pa.StructArray.from_arrays(
                [sizes, fingerprints, buckets], ["n_shingles", "fingerprint", "buckets"]
            )

        return sketch_batch

    return map_chunks(
        text, make_sketcher, "n_shingles long, fingerprint binary, buckets array<long>"
    )


def hashed_shingles(text: Column, shingle_words: int) -> Column:
    """Return the shingle set that `minhash_sketch` summarises, as an array of distinct 64-bit hashes."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashes.view(np.int64)
                for hashes in _iter_shingle_hash_sets(texts, shingle_words)
            ],
            pa.list_(pa.int64()),
        )

    return map_chunks(text, lambda: hash_batch, "array<long>")


def _iter_shingle_hash_sets(
    texts: pa.Array, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    for hashes in map(
        np.sort, shingle_hashes(split_words(texts, pc.ascii_lower), shingle_words)
    ):
        yield np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
