"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for sorted sets of integers.

Each gap between consecutive values is split into a binary-coded remainder and a unary-coded quotient. The two are
stored in separate streams so that both encoding and decoding can be vectorized.
"""

import math
import struct

import numpy as np

# Value count and remainder bit width.
_HEADER = "<IB"


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode one or more ascending, distinct, non-negative integers at about ``log2(mean gap) + 1.5`` bits each."""
    gaps = np.diff(sorted_values, prepend=-1).astype("<i8") - 1
    bit_width = max(round(math.log2(gaps.mean() * math.log(2) + 0.5)), 0)
    remainders = np.unpackbits(
        gaps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :bit_width]
    stop_positions = np.cumsum((gaps >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, dtype=np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER, len(gaps), bit_width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    count, bit_width = struct.unpack_from(_HEADER, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
    )
    padded = np.zeros((count, 64), dtype=np.uint8)
    padded[:, :bit_width] = bits[: count * bit_width].reshape(count, bit_width)
    remainders = np.packbits(padded, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum((quotients << bit_width | remainders) + 1) - 1
