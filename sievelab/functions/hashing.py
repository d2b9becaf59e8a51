"""Deterministic pseudo-random values and feature hashing.

Values are derived from a hash of the row key rather than a random number generator, so they are stable across
task retries and independent of the order and partitioning of the input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sievelab.functions.expressions import ColumnOrName, as_column, bind_once

DEFAULT_SEED = 42
_UINT32_RANGE = 2**32


def seeded_digest(*key_cols: ColumnOrName, seed: int | str = DEFAULT_SEED) -> Column:
    """Return the hex MD5 digest of `seed:key`. Sorting by it gives a deterministic pseudo-random row order."""
    return F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), *[as_column(col).cast("string") for col in key_cols]
        )
    )


def _extract_digest_word(digest: Column, number: int) -> Column:
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("bigint")


def digest_to_fraction(digest: ColumnOrName) -> Column:
    """Map the first 32 bits of a hex digest to [0, 1). The result is non-decreasing in the digest."""
    return _extract_digest_word(as_column(digest), 0) / float(_UINT32_RANGE)


def seeded_uniform(*key_cols: ColumnOrName, seed: int | str = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key columns."""
    return digest_to_fraction(seeded_digest(*key_cols, seed=seed))


def md5_bucket(token: ColumnOrName, num_buckets: int) -> Column:
    """Return the full 128-bit MD5 hash of a string modulo `num_buckets`."""
    if not 0 < num_buckets < 2**31:
        raise ValueError("The number of buckets must be a positive 32-bit integer.")
    if _UINT32_RANGE % num_buckets == 0:
        return (_extract_digest_word(F.md5(token), 3) % num_buckets).cast("int")

    def digest_to_bucket(digest: Column) -> Column:
        remainder = F.lit(0).cast("bigint")
        for word_index in range(4):
            remainder = (
                remainder * _UINT32_RANGE + _extract_digest_word(digest, word_index)
            ) % num_buckets
        return remainder.cast("int")

    return bind_once(F.md5(token), digest_to_bucket)
