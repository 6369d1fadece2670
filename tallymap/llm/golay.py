"""Fuzzy hashing of 23-bit words with the perfect binary Golay code.

Every word is within Hamming distance 3 of exactly one of the 4,096 codewords. A word's keys are the indices
of the codewords that it and its 23 one-bit neighbours decode to. A word in the interior of a decoding sphere
has one key, a word on its surface has six, and words one bit apart always share a key. See Berkovich and
El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing" (2000).
"""

import json
from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 23
_CHECK_BITS = 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101


def nearby_codewords(word: Column) -> Column:
    """Return the array of 12-bit keys for ``word``, a long of at most 23 bits."""
    parity_masks = [
        sum(
            (_syndrome(1 << position) >> check_bit & 1) << position
            for position in range(WORD_BITS)
        )
        for check_bit in range(_CHECK_BITS)
    ]
    syndrome = sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << check_bit)
        for check_bit, mask in enumerate(parity_masks)
    )
    correction_table = F.from_json(
        F.lit(json.dumps(_build_correction_table())), "array<array<bigint>>"
    )
    return F.transform(
        correction_table[syndrome],
        lambda correction: F.shiftright(word, _CHECK_BITS).bitwiseXOR(correction),
    )


def _syndrome(word: int) -> int:
    """Return the remainder of dividing the word's polynomial by the generator polynomial."""
    while word >> _CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << (
            word.bit_length() - _GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


@cache
def _build_correction_table() -> list[list[int]]:
    """Map each syndrome to the XOR masks that turn a word's upper 12 bits into the indices of nearby codewords."""
    bit_masks = [1 << position for position in range(WORD_BITS)]
    error_patterns = {
        _syndrome(sum(bits)): sum(bits)
        for weight in range(4)
        for bits in combinations(bit_masks, weight)
    }
    mask_syndromes = [(mask, _syndrome(mask)) for mask in (0, *bit_masks)]
    return [
        sorted(
            {
                (mask ^ error_patterns[syndrome ^ delta]) >> _CHECK_BITS
                for mask, delta in mask_syndromes
            }
        )
        for syndrome in range(1 << _CHECK_BITS)
    ]
