"""Word shingles, as 64-bit hashes for batch sketching and as word tuples for exact comparison.

A shingle is a sequence of `width` consecutive words. A text with fewer words produces a single shingle containing
all of them, and a text with no words produces none.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class TokenizedTexts(NamedTuple):
    """A dictionary-encoded batch of texts. The words of text i are `vocabulary[numbers[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> list[bytes]:
        return self.vocabulary[
            self.numbers[self.bounds[text_index] : self.bounds[text_index + 1]]
        ].tolist()


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a deterministic pseudorandom permutation of the unsigned 64-bit integers."""
    values = values + _GOLDEN
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd numbers. Multiplying by an odd number permutes the 64-bit integers."""
    return mix_hash64(np.arange(count, dtype=np.uint64)) | 1


def split_words(
    texts: pa.Array, normalise: Callable[[pa.Array], pa.Array]
) -> TokenizedTexts:
    """Split on ASCII whitespace and normalise each distinct word once, dropping words that become empty."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = normalise(encoded.dictionary).cast(pa.large_binary())
    token_ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[token_ids]
    offsets = np.concatenate(([0], np.cumsum(is_word)))[tokens.offsets.to_numpy()]
    return TokenizedTexts(
        vocabulary.to_numpy(zero_copy_only=False), token_ids[is_word], offsets
    )


def shingle_hashes(tokenized: TokenizedTexts, width: int) -> list[np.ndarray]:
    """Return the shingle hashes of each text in order, including duplicates."""
    word_counts = np.diff(tokenized.bounds)
    padding = width - 1
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokenized.vocabulary),
        np.uint64,
        len(tokenized.vocabulary),
    )
    # Zero-pad between texts to complete the single shingle of a text shorter than `width`.
    pad_offsets = np.arange(len(word_counts)) * padding
    length = len(tokenized.numbers) + len(word_counts) * padding
    padded = np.zeros(length + padding, np.uint64)
    padded[np.arange(len(tokenized.numbers)) + np.repeat(pad_offsets, word_counts)] = (
        word_hashes[tokenized.numbers]
    )
    window_hashes = mix_hash64(
        sum(
            padded[i : i + length] * multiplier
            for i, multiplier in enumerate(odd_multipliers(width))
        )
    )
    shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    return [
        window_hashes[start : start + count]
        for start, count in zip(tokenized.bounds[:-1] + pad_offsets, shingle_counts)
    ]


def shingle_set(words: Sequence[bytes], width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of a single text."""
    return set(zip(*(words[i:] for i in range(min(width, len(words))))))
