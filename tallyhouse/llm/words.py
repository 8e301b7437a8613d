"""Vectorised word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import sizes_to_offsets, concat_ranges, get_value_lengths

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Odd multipliers for Rabin-Karp hashes modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD1342543DE82EF95

# Texts are hashed in chunks that fit in the CPU cache.
CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts. The words of text ``i`` are the slice ``first[i]:first[i + 1]``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(texts: pa.Array, *, lower_ascii: bool = False) -> "Words":
        # Spaces separate the texts and pad the buffer so that the last word can be read in 8-byte blocks.
        data = b" ".join(
            [b"", *texts.fill_null("").cast(pa.large_binary()).to_pylist(), b" " * 8]
        )
        data = data.lower() if lower_ascii else data
        byte_values = np.frombuffer(data, np.uint8)
        is_space = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
        )
        text_starts = sizes_to_offsets(get_value_lengths(texts) + 1) + 1
        return Words(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) // 8
        remaining_bytes = np.repeat(lengths, block_counts) - 8 * concat_ranges(
            0, block_counts
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        blocks = (
            uint64_view[np.repeat(self.ends, block_counts) - remaining_bytes]
            << excess_bits
        )
        prefix_sums = _prefix_sums(
            splitmix64(splitmix64(blocks) + remaining_bytes.astype(np.uint64))
        )
        return np.diff(prefix_sums[sizes_to_offsets(block_counts)])


def compute_window_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
    base: int = HASH_BASE,
) -> np.ndarray:
    """Compute Rabin-Karp hashes of windows over word hashes, in O(1) per window regardless of its width."""
    prefix_sums = _prefix_sums(
        hashes * np.cumprod(np.full(len(hashes), base, np.uint64))
    )
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    return splitmix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
