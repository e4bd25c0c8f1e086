"""Signed feature hashing (Weinberger et al., 2009) with 32-bit MurmurHash3.

Spark's ``hash`` has a fixed seed of 42 and nonstandard handling of trailing bytes, so its buckets
are incompatible with other tools. This module implements the standard algorithm on 32-bit words
stored in BIGINTs. It is intended for vocabularies: hash each distinct term once, then join.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash3 (x86, 32-bit) constants.
_BLOCK_FACTORS = (0xCC9E2D51, 0x1B873593)
_STATE_INCREMENT = 0xE6546B64
_FINAL_FACTORS = (0x85EBCA6B, 0xC2B2AE35)

_WORD = 1 << 32


def _to_uint32(value: Column) -> Column:
    return value.bitwiseAND(_WORD - 1)


def _multiply_uint32(word: Column, factor: int) -> Column:
    # The signed form of the factor gives the same low bits and cannot overflow a BIGINT.
    return _to_uint32(word * (factor - _WORD if factor >= _WORD // 2 else factor))


def _rotate_left(word: Column, bits: int) -> Column:
    return _to_uint32(F.shiftleft(word, bits)).bitwiseOR(F.shiftright(word, 32 - bits))


def _xor_shift(word: Column, bits: int) -> Column:
    return word.bitwiseXOR(F.shiftright(word, bits))


def _mix_block(data: Column, offset: Column) -> Column:
    """Mix the little-endian word at a byte offset, zero-padding past the end of the data."""
    hex_bytes = [F.hex(F.substring(data, offset + byte, 1)) for byte in (4, 3, 2, 1)]
    word = F.conv(F.concat(F.lit("0"), *hex_bytes), 16, 10).cast("long")
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(word, _BLOCK_FACTORS[0]), 15), _BLOCK_FACTORS[1]
    )


def murmur3(text: Column) -> Column:
    """Hash UTF-8 text with seed 0 to a signed 32-bit value, e.g. ``foo`` to -156908512."""
    data = text.cast("binary")
    length = F.octet_length(text)

    def update_state(state: Column, offset: Column) -> Column:
        xor_state = state.bitwiseXOR(_mix_block(data, offset))
        full_block_state = _to_uint32(
            _rotate_left(xor_state, 13) * 5 + _STATE_INCREMENT
        )
        return F.when(offset + 4 <= length, full_block_state).otherwise(xor_state)

    def finalize(state: Column) -> Column:
        state = _multiply_uint32(
            _xor_shift(state.bitwiseXOR(length), 16), _FINAL_FACTORS[0]
        )
        state = _xor_shift(
            _multiply_uint32(_xor_shift(state, 13), _FINAL_FACTORS[1]), 16
        )
        return F.shiftright(F.shiftleft(state, 32), 32)

    offsets = F.sequence(F.lit(0), length, F.lit(4))
    return F.aggregate(offsets, F.lit(0).cast("long"), update_state, finalize)


def signed_bucket(hash_value: Column, num_buckets: int) -> Column:
    """Map a signed hash to a struct of ``bucket_no`` and ``term_sign`` (1 or -1)."""
    return F.struct(
        (F.abs(hash_value) % num_buckets).cast("int").alias("bucket_no"),
        F.when(hash_value < 0, -1).otherwise(1).alias("term_sign"),
    )
