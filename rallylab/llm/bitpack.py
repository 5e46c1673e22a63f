"""Fixed-width bit packing of unsigned integers into 64-bit words, least significant bit first."""

import numpy as np

WORD_BITS = 64


def pack(values: np.ndarray, bit_width: int) -> np.ndarray:
    """Pack values below ``2 ** bit_width``. Each block of 64 fills ``bit_width`` words; the last is zero-padded."""
    padded = np.pad(values.ravel(), (0, -values.size % WORD_BITS))
    lanes = np.ascontiguousarray(padded.reshape(-1, WORD_BITS).T, "<u8")
    words = np.zeros((bit_width, lanes.shape[1]), "<u8")
    for lane in range(WORD_BITS if bit_width else 0):
        word, shift = divmod(lane * bit_width, WORD_BITS)
        words[word] |= lanes[lane] << shift
        if shift + bit_width > WORD_BITS:
            words[word + 1] |= lanes[lane] >> (WORD_BITS - shift)
    return words.T.ravel()


def unpack(words: np.ndarray, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values from the output of :func:`pack`. Supports widths of up to 32 bits."""
    if not bit_width:
        return np.zeros(count, np.uint32)
    words = np.ascontiguousarray(words.reshape(-1, bit_width).T)
    lanes = np.empty((WORD_BITS, words.shape[1]), np.uint32)
    for lane in range(WORD_BITS):
        word, shift = divmod(lane * bit_width, WORD_BITS)
        bits = words[word] >> shift
        if shift + bit_width > WORD_BITS:
            bits |= words[word + 1] << (WORD_BITS - shift)
        lanes[lane] = bits & ((1 << bit_width) - 1)
    return lanes.T.ravel()[:count]
