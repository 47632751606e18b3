"""Vectorised operations on a batch of texts whose words are concatenated into one flat array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the vocabulary, indices into it, and the word count of each text."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    lengths = parts.value_lengths().to_numpy().astype(np.int64)
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    text_indices = np.searchsorted(np.cumsum(lengths), empty_indices, side="right")
    return EncodedWords(
        encoded.dictionary,
        np.delete(ids, empty_indices),
        lengths - np.bincount(text_indices, minlength=len(texts)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_pylist()), np.uint64
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the bijective SplitMix64 finaliser."""
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        hashes = (hashes ^ (hashes >> shift)) * np.uint64(multiplier)
    return hashes ^ (hashes >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths."""
    return np.cumsum(lengths) - lengths


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths), lengths
    )


def rolling_hashes(
    word_hashes: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word window within each text, and the window count per text.

    Uses a polynomial hash modulo 2**64 computed from prefix sums, so the cost is independent of width.
    """
    window_counts = np.maximum(lengths - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths), window_counts)
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * _powers(GOLDEN_GAMMA, len(word_hashes)), out=prefix_sums[1:]
    )
    inverse_powers = _powers(pow(GOLDEN_GAMMA, -1, 1 << 64), len(word_hashes))
    return (
        mix_hashes(
            (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
        ),
        window_counts,
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def pack(integers: np.ndarray) -> bytes:
    """Compress non-negative integers, byte-shuffled so that bytes of equal significance are adjacent."""
    downcast = integers.astype(
        np.min_scalar_type(integers.max(initial=0)).newbyteorder("<")
    )
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into unsigned integers."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.ascontiguousarray(byte_planes.T).view(f"<u{packed[0]}").ravel()


def pack_sorted(integers: np.ndarray) -> bytes:
    """Compress ascending integers using delta encoding."""
    return pack(np.diff(integers, prepend=integers.dtype.type(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack_sorted`."""
    return np.cumsum(unpack(packed), dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
