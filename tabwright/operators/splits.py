"""Hold-out splits, folds and mini-batches that have exact sizes and do not depend on the partitioning.

Randomness comes from a seeded hash of each row's key. The hash is collision-free for BIGINT keys, so taking
the first t rows in random order is equivalent to filtering on a hash threshold. Only that threshold has to
be computed; the split itself is a projection and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, least, lit, nullif, when

from tabwright.functions import sqltext
from tabwright.operators.bounded import collect_bounded
from tabwright.operators.ranking import KeyRankSelector, with_row_index

SEED = 42
MAX_CLASSES = 1000

ClassSizes = Mapping[Hashable, int]


class Split(NamedTuple):
    """Rows tagged with a ``subset`` column, plus per-class row counts for the training and hold-out sets."""

    rows: DataFrame
    train_sizes: ClassSizes
    held_out_sizes: ClassSizes

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("subset = 'train'")

    @property
    def held_out(self) -> DataFrame:
        return self.rows.filter("subset != 'train'")

    @property
    def train_count(self) -> int:
        return sum(self.train_sizes.values())

    @property
    def held_out_count(self) -> int:
        return sum(self.held_out_sizes.values())


def draw(key: str, salt: str, seed: int = SEED, *extra_exprs: str) -> str:
    """Return SQL that hashes each key to a uniform BIGINT. Different salts or seeds give independent values."""
    return f"xxhash64({', '.join([sqltext.text(salt), f'{seed}L', *extra_exprs, sqltext.name(key)])})"


def compute_train_quotas(
    sizes: ClassSizes, test_size: float = 0.2
) -> dict[Hashable, int]:
    """Compute the training row count per class when ``ceil(test_size * n)`` of ``n`` rows are held out.

    Uses the largest remainder method: each class gets its proportional share rounded down, and leftover
    rows go to the largest remainders, with ties broken by the lowest class label.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")
    total = sum(sizes.values())
    train_count = total - math.ceil(Fraction(str(test_size)) * total)
    quotas = {label: train_count * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes,
        key=lambda label: (-(train_count * sizes[label] % total), label is None, label),
    )
    for label in by_remainder[: train_count - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def count_by_class(df: DataFrame, label: str) -> dict[Hashable, int]:
    """Count the rows in each class."""
    return dict(
        collect_bounded(df.groupBy(sqltext.name(label)).count(), MAX_CLASSES, "classes")
    )


def balanced_class_weights(
    sizes: ClassSizes, num_classes: int = 2
) -> dict[Hashable, float]:
    """Return ``n / (num_classes * size)`` for each non-empty class, so all classes contribute equally to the loss."""
    total = sum(sizes.values())
    return {
        label: total / (num_classes * size) for label, size in sizes.items() if size
    }


def class_weights(
    df: DataFrame, label: str, num_classes: int = 2
) -> dict[Hashable, float]:
    """Compute :func:`balanced_class_weights` from a DataFrame's class counts."""
    return balanced_class_weights(count_by_class(df, label), num_classes)


def map_class_values(label: str, values: Mapping[Hashable, Column | float]) -> Column:
    """Map each row's class to its entry in ``values``; unmapped classes get null."""
    label_col, result = expr(label), lit(None)
    for class_label, value in values.items():
        result = when(label_col.eqNullSafe(class_label), value).otherwise(result)
    return result


def _bucket_by_rank(
    df: DataFrame,
    key: str,
    stratum: str,
    cut_ranks_fn: Callable[[ClassSizes], Mapping[Hashable, Sequence[int]]],
) -> tuple[Column, ClassSizes]:
    """Bucket each stratum, ordered by ``key``, at the ranks that ``cut_ranks_fn`` computes from the stratum sizes.

    Returns a bucket index column (the number of cut points at or before each row) and the stratum sizes.
    """
    keys = df.selectExpr(f"{stratum} AS stratum", f"bigint({key}) AS key").persist()
    try:
        selector = KeyRankSelector(keys)
        bounds = selector.keys_at(cut_ranks_fn(selector.sizes))
    finally:
        keys.unpersist()
    bucket_exprs = {
        group: expr(
            " + ".join(["0", *(f"int({key} >= {bound})" for bound in group_bounds)])
        )
        for group, group_bounds in bounds.items()
    }
    return map_class_values(stratum, bucket_exprs).cast("int"), selector.sizes


def _split_holdout(
    df: DataFrame, stratum: str, test_size: float, seed: int, key: str, held_out: str
) -> Split:
    def compute_cut_ranks(sizes: ClassSizes) -> dict[Hashable, list[int]]:
        return {
            label: [quota]
            for label, quota in compute_train_quotas(sizes, test_size).items()
        }

    bucket, sizes = _bucket_by_rank(
        df, draw(key, "hold-out", seed), stratum, compute_cut_ranks
    )
    quotas = compute_train_quotas(sizes, test_size)
    rows = df.withColumn("subset", when(bucket == 0, "train").otherwise(held_out))
    return Split(
        rows, quotas, {label: size - quotas[label] for label, size in sizes.items()}
    )


def random_split(
    df: DataFrame,
    test_size: float = 0.2,
    seed: int = SEED,
    key: str = "row_id",
    held_out: str = "test",
) -> Split:
    """Hold out exactly ``ceil(test_size * n)`` rows at random."""
    return _split_holdout(df, "0", test_size, seed, key, held_out)


def stratified_split(
    df: DataFrame,
    label: str,
    test_size: float = 0.2,
    seed: int = SEED,
    key: str = "row_id",
    held_out: str = "test",
) -> Split:
    """Split like :func:`random_split`, with per-class training sizes from :func:`compute_train_quotas`."""
    return _split_holdout(df, sqltext.name(label), test_size, seed, key, held_out)


def stable_split(
    df: DataFrame,
    test_size: float = 0.2,
    seed: int = SEED,
    key: str = "row_id",
    held_out: str = "test",
) -> DataFrame:
    """Hold out each row with probability ``test_size``. Assignments stay fixed as other rows are added or removed."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")
    threshold = (1 << 63) - math.ceil(test_size * (1 << 64))
    subset_expr = f"if({draw(key, 'hold-out', seed)} >= {threshold}, {sqltext.text(held_out)}, 'train')"
    return df.withColumn("subset", expr(subset_expr))


def validate_num_folds(k: int) -> None:
    """Raise ``ValueError`` for fewer than 2 folds, which would leave no training data."""
    if k < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {k}")


def kfold_shuffled(
    df: DataFrame,
    k: int = 5,
    seed: int = SEED,
    key: str = "row_id",
    where: str = "true",
) -> DataFrame:
    """Assign a random ``fold`` to the rows matching the SQL predicate ``where``; other rows get null.

    The first ``n mod k`` folds get one row more than the others.
    """
    validate_num_folds(k)

    def compute_cut_ranks(sizes: ClassSizes) -> dict[Hashable, list[int]]:
        return {
            group: list(accumulate(n // k + (f < n % k) for f in range(k - 1)))
            for group, n in sizes.items()
        }

    fold, _ = _bucket_by_rank(
        df.filter(where), draw(key, "fold", seed), "0", compute_cut_ranks
    )
    return df.withColumn("fold", when(expr(where), fold))


def kfold_contiguous(
    df: DataFrame, k: int = 5, order_by: str = "row_id", remainder: str = "none"
) -> DataFrame:
    """Add a ``fold`` column that splits the rows, ordered by a unique integer, into ``k`` equal contiguous folds.

    The last ``n mod k`` rows get a null fold, or go to the last fold if ``remainder`` is ``"last"``.
    """
    validate_num_folds(k)
    if remainder not in ("none", "last"):
        raise ValueError("remainder must be 'none' or 'last'")

    def compute_cut_ranks(sizes: ClassSizes) -> dict[Hashable, list[int]]:
        return {
            group: [n // k * (f + 1) for f in range(k)] for group, n in sizes.items()
        }

    bucket, _ = _bucket_by_rank(df, sqltext.name(order_by), "0", compute_cut_ranks)
    return df.withColumn(
        "fold",
        least(bucket, lit(k - 1)) if remainder == "last" else nullif(bucket, lit(k)),
    )


def select_validation_fold(df: DataFrame, fold: int) -> DataFrame:
    """Return the validation rows for a fold."""
    return df.filter(f"fold = {fold:d}")


def select_training_folds(df: DataFrame, fold: int) -> DataFrame:
    """Return the training rows for a fold, i.e. the rows in all other folds."""
    return df.filter(f"fold != {fold:d}")


def assign_batches(
    df: DataFrame,
    batch_size: int,
    epochs: Sequence[int] = (1,),
    shuffle: bool = True,
    seed: int = SEED,
    key: str = "row_id",
    total: int | None = None,
) -> DataFrame:
    """Return one row per input row and ``epoch``, with its ``batch_no`` and that batch's size as ``batch_rows``.

    Rows are batched in a new random order each epoch, or in key order if ``shuffle`` is false.
    A partial last batch is kept. The row count is computed unless ``total`` is given.
    """
    total = df.count() if total is None else total
    epoch_col = expr(f"explode({sqltext.array(map(str, sorted(set(epochs))), 'INT')})")
    if shuffle:
        order = ["epoch", expr(draw(key, "batch", seed, "epoch"))]
        ranked_df = with_row_index(df.withColumn("epoch", epoch_col), order, "_rank")
    else:
        ranked_df = with_row_index(df, [key], "_rank").withColumn("epoch", epoch_col)
    batch_no = f"(_rank % {max(total, 1)} DIV {batch_size:d})"
    batch_rows = f"least({batch_size:d}L, {total}L - {batch_no} * {batch_size:d})"
    return ranked_df.selectExpr(
        "* EXCEPT (_rank)", f"{batch_no} AS batch_no", f"{batch_rows} AS batch_rows"
    )
