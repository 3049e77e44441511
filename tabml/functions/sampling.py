"""Deterministic, hash-based assignment of rows to splits and folds.

Each row's random value is a hash of the seed and its key columns. Unlike `randomSplit`, this needs no sort and is
stable across row order, file layout and task retries. Rows with equal keys get the same assignment, so duplicates never
leak into a test set.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, when, xxhash64

# Seed for all splits and models, unless overridden per job.
DEFAULT_SEED = 13309

_FRACTION_BITS = 53


def draw(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the key columns to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *key_cols)
    return shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) / float(
        1 << _FRACTION_BITS
    )


def assign_split(
    key_cols: Sequence[str], train_ratio: float = 0.8, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each row to `train` with probability `train_ratio`, otherwise to `test`."""
    if not 0 <= train_ratio <= 1:
        raise ValueError(f"train_ratio must lie between 0 and 1, not {train_ratio}")
    return when(draw(key_cols, seed, "split") < train_ratio, "train").otherwise("test")


def assign_fold(
    key_cols: Sequence[str], folds: int, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each row to a fold from 0 to `folds - 1` with equal probability."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {folds}")
    return floor(draw(key_cols, seed, "fold") * folds).cast("int")
