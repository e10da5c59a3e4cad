"""Quality filters with statistically calibrated cutoffs (Learn then Test; Angelopoulos et al., 2021).

Each rule has a grid of candidate cutoffs that is fixed before any label is seen, so the labelled documents form a
holdout set. Within each stratum (e.g. a language), a cutoff is certified if the exact binomial upper bound on its
false rejection rate is within the rule's share of the risk budget.

The significance level is split evenly across strata and by weight across rules (Bonferroni correction).
Rejections grow monotonically along a rule's grid, so fixed-sequence testing needs no further correction. Half of
the weight is proportional to the bad documents a rule can reject, and half is split evenly among the rules that
reject any. The bad documents are independent of the good ones a rule is tested on. Any choice among certified
cutoffs preserves the guarantee, so the one that best separates the labels is selected.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    map_from_entries,
    row_number,
    sign,
    struct,
    try_divide,
    when,
)

from tabwright.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from tabwright.llm.columns import named, null_to_empty, pack_row, row_key, unpack_row
from tabwright.llm.joins import adaptive_left_join, fits_broadcast
from tabwright.llm.text_measures import compute_text_metrics
from tabwright.workspace import materialize

# Documents that are too short or too repetitive are always rejected and are excluded from calibration.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents where the ratio of two text metrics is above a cutoff (below it if ``too_low`` is set)."""

    name: str
    count: str
    per: str
    cutoffs: tuple[float, ...]
    too_low: bool = False

    def ladder(self) -> list[float]:
        """Return the cutoffs ordered from most lenient to strictest."""
        return sorted(map(float, self.cutoffs), reverse=not self.too_low)

    def rejects(self, cutoff: Column) -> Column:
        ratio = try_divide(col(self.count), col(self.per))
        return ratio < cutoff if self.too_low else ratio > cutoff


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (2, 1, 0.5, 0.3, 0.2, 0.1, 0.05)),
    QualityRule("capitals", "n_capitals", "word_chars", (0.8, 0.6, 0.5, 0.4, 0.3)),
    QualityRule("digits", "n_digits", "word_chars", (0.8, 0.6, 0.5, 0.4, 0.3)),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", (0.8, 0.6, 0.5, 0.4, 0.3)),
    QualityRule("stutter", "n_stutters", "n_words", (0.7, 0.5, 0.4, 0.3, 0.2, 0.1)),
    QualityRule("long_words", "word_chars", "n_words", (40, 25, 16, 12, 10, 9)),
    QualityRule("short_words", "word_chars", "n_words", (1.5, 2, 2.5, 3), too_low=True),
)


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """Bounds the false rejection rate by ``false_rejection`` in all strata simultaneously, at level ``confidence``.

    The guarantee assumes the labelled documents are a random sample. Subject to the bound, a cutoff is only
    selected if it rejects more than ``loss_cost`` bad documents for each good document it rejects.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    loss_cost: float = 4.0

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def _with_text_metrics(
    docs: DataFrame, id_column: str, text_column: str, stratum_column: str
) -> DataFrame:
    packed_df = pack_row(
        docs,
        key=row_key(id_column, text_column, stratum_column),
        stratum=named(stratum_column),
        text=null_to_empty(text_column),
    )
    # Use a generator so the metrics are computed once. Spark would inline a projection into every filter on them.
    metrics_df = packed_df.select(
        "row", "key", "stratum", inline(array(compute_text_metrics(col("text"))))
    )
    return metrics_df.withColumn("base_failed", expr(BASE_FAILURE_CONDITION))


def measure_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
) -> DataFrame:
    """Materialize ``key``, ``stratum``, the :func:`compute_text_metrics` columns and ``base_failed`` in one scan."""
    return materialize(
        _with_text_metrics(docs, id_column, text_column, stratum_column).drop("row"),
        "measures",
    )


def _build_holdout(metrics_df: DataFrame, labels: DataFrame) -> DataFrame:
    deduped_labels = (
        labels.toDF("id", "good")
        .dropna()
        .groupBy("id")
        .agg(bool_or(col("good").cast("boolean")).alias("good"))
    )
    return (
        metrics_df.filter("NOT base_failed")
        .withColumn("id", col("key.id"))
        .distinct()
        .join(deduped_labels, "id")
    )


def _evaluate_cutoffs(holdout_df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Count the good documents, and the rejected good and bad documents, per stratum, rule and cutoff."""
    candidates = [
        struct(
            lit(rule.name).alias("rule"),
            lit(len(rule.cutoffs) - 1 - index).alias("leniency"),
            lit(cutoff).alias("cutoff"),
            rule.rejects(lit(cutoff)).alias("rejects"),
        )
        for rule in rules
        for index, cutoff in enumerate(rule.ladder())
    ]
    exploded_df = holdout_df.select("stratum", "good", inline(array(*candidates)))
    return exploded_df.groupBy("stratum", "rule", "leniency", "cutoff").agg(
        expr("count_if(good) AS n_good"),
        expr("count_if(good AND rejects) AS good_rejected"),
        expr("count_if(NOT good AND rejects) AS bad_rejected"),
    )


def select_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return the best certified cutoff per stratum and rule, with its counts and ``false_rejection_bound``.

    ``labels`` has two columns: the document id and whether the document is good (true or 1). Rows containing nulls
    are ignored, duplicate documents count once, and conflicting labels resolve to good. No row is returned where
    there are too few labels to certify a cutoff. Ties in gain are broken in favour of the most lenient cutoff.
    """
    cutoff_stats_df = materialize(
        _evaluate_cutoffs(_build_holdout(metrics_df, labels), rules), "trials"
    )
    num_strata = max(cutoff_stats_df.select("stratum").distinct().count(), 1)
    stratum_window = Window.partitionBy("stratum")
    rule_window = Window.partitionBy("stratum", "rule")

    def rule_share(value: Column) -> Column:
        return try_divide(
            F.sum(value).over(rule_window), F.sum(value).over(stratum_window)
        )

    max_bad_rejected = expr("if(leniency = 0, bad_rejected, 0)")
    weighted_df = cutoff_stats_df.withColumn(
        "weight",
        (rule_share(max_bad_rejected) + rule_share(sign(max_bad_rejected))) / 2,
    )

    good_rejected = col("good_rejected")
    n_good = col("n_good")
    risk_budget = col("weight") * guarantee.false_rejection
    significance = col("weight") * (1 - guarantee.confidence) / num_strata
    gain = col("bad_rejected") - guarantee.loss_cost * good_rejected
    certified_df = weighted_df.filter(
        when(
            (gain > 0) & (good_rejected < n_good * risk_budget),
            binomial_cdf(good_rejected, n_good, risk_budget) <= significance,
        )
    )
    ranked_df = certified_df.withColumn(
        "rank", row_number().over(rule_window.orderBy(gain.desc(), desc("leniency")))
    )
    upper_bound = clopper_pearson_upper_bound(
        good_rejected, n_good, significance
    ).alias("false_rejection_bound")
    return ranked_df.filter("rank = 1").select(
        "stratum", "rule", "cutoff", n_good, good_rejected, "bad_rejected", upper_bound
    )


def apply_cutoffs(
    metrics_df: DataFrame, cutoffs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to the document metrics. A rule without a cutoff rejects nothing."""
    cutoff_map = map_from_entries(collect_list(struct("rule", "cutoff")))
    stratum_cutoffs_df = materialize(
        cutoffs.groupBy("stratum").agg(cutoff_map.alias("cutoffs")), "cutoffs"
    )
    failed_rules = [
        when(rule.rejects(col("cutoffs")[rule.name]), rule.name) for rule in rules
    ]
    return (
        adaptive_left_join(metrics_df, stratum_cutoffs_df, "stratum", spread=col("key"))
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("cutoffs")
    )


@dataclass(frozen=True)
class QualityFilter:
    """Computes text metrics, calibrates cutoffs on labelled documents (see :func:`select_cutoffs`) and applies them.

    Null or empty texts have no words and fail the base rule; long texts are not truncated. Null is treated as its
    own stratum. Without enough labels, only the base rule applies. Duplicate rows and rows with null or duplicate
    ids are each evaluated on their own text. Empty input produces empty output.
    """

    rules: tuple[QualityRule, ...] = RULES
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee()
    id_column: str = "doc_id"
    text: str = "text"
    stratum: str = "lang"

    def _judge(self, metrics_df: DataFrame, labels: DataFrame) -> DataFrame:
        cutoffs = select_cutoffs(
            metrics_df.drop("row"), labels, self.rules, self.guarantee
        )
        return apply_cutoffs(metrics_df, cutoffs, self.rules)

    def verdicts(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return only the id, ``stratum``, metrics, ``base_failed``, ``failed_rules`` and ``kept`` for each row."""
        verdicts_df = self._judge(
            measure_documents(docs, self.id_column, self.text, self.stratum), labels
        )
        return verdicts_df.select(
            col("key.id").alias(self.id_column), expr("* EXCEPT (key)")
        )

    def calibrate(self, holdout_df: DataFrame, labels: DataFrame) -> DataFrame:
        """Run :func:`select_cutoffs` on labelled documents. The result can be saved and reused."""
        metrics_df = measure_documents(
            holdout_df, self.id_column, self.text, self.stratum
        )
        return select_cutoffs(metrics_df, labels, self.rules, self.guarantee)

    def passing(self, docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
        """Return the rows that pass the base rule and the given cutoffs, using a single scan."""
        metrics_df = _with_text_metrics(docs, self.id_column, self.text, self.stratum)
        return unpack_row(apply_cutoffs(metrics_df, cutoffs, self.rules).filter("kept"))

    def keep(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, preserving all input columns regardless of their names.

        Text is never shuffled. If the labelled ids can be broadcast, a semi join selects the calibration documents.
        Otherwise the rows are materialized together with their metrics. Both paths return the same rows.
        """
        labelled_ids = labels.toDF("labelled", "good").select("labelled")
        if fits_broadcast(labelled_ids):
            holdout_df = pack_row(docs, labelled=named(self.id_column)).join(
                broadcast(labelled_ids), "labelled", "left_semi"
            )
            return self.passing(docs, self.calibrate(unpack_row(holdout_df), labels))
        metrics_df = _with_text_metrics(
            docs, self.id_column, self.text, self.stratum
        ).filter("NOT base_failed")
        return unpack_row(
            self._judge(materialize(metrics_df, "measured"), labels).filter("kept")
        )
