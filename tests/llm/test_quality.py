"""Test text metrics against plain Python, and cutoffs against exact binomial sums and held-out documents."""

import math
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from tabwright.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from tabwright.llm.quality import (
    FalseRejectionGuarantee,
    QualityFilter,
    QualityRule,
    measure_documents,
    select_cutoffs,
)
from tabwright.llm.queries import read_quality_labels, quality_verdicts
from tabwright.llm.tables import read_corpus
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_multiset,
    documents,
    random_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan

LABEL_SCHEMA = "doc_id BIGINT, good INT"


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_capitals": sum(unicodedata.category(char) == "Lu" for char in text or ""),
        "n_digits": len(re.findall("[0-9]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_stutters": sum(a == b for a, b in zip(words, words[1:])),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def cdf(events, trials, rate):
    return sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )


def random_text_with_symbols(seed, num_symbols):
    """Return 40 random words followed by `num_symbols` hash characters."""
    return random_text(seed, 40) + "#" * num_symbols


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "B",
        "é𝒳",
        "7",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = [
        None,
        "",
        " \n\n ",
        "a a a a a",
        "a a a a a a",
        "x\nx\r\nx\n \n ",
        "w" * 200_000,
    ]
    texts += [random_text(2, 60_000) + " " + random_text(2, 500), "spam " * 50_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(60)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(4, 60))) for _ in range(60)]
    for row in measure_documents(documents(spark, texts)).collect():
        expected = measures(texts[row.key.id])
        assert {name: row[name] for name in expected} == expected


def test_binomial_cdf_and_upper_bound_match_exact_sums(spark):
    cases = [(0, 10, 0.3), (3, 50, 0.05), (40, 1000, 0.05), (9, 10, 0.99)]
    k, n, rate = col("k"), col("n"), col("rate")
    result_df = table(spark, cases, "k BIGINT, n BIGINT, rate DOUBLE").select(
        "*", binomial_cdf(k, n, rate), clopper_pearson_upper_bound(k, n, lit(0.01))
    )
    for events, trials, probability, actual_cdf, upper_bound in result_df.collect():
        assert actual_cdf == pytest.approx(cdf(events, trials, probability), rel=1e-9)
        assert cdf(events, trials, upper_bound) == pytest.approx(0.01, rel=1e-6)
    large_n_df = spark.range(1).select(
        binomial_cdf(lit(50_000), lit(1_000_000), lit(0.05))
    )
    assert large_n_df.first()[0] == pytest.approx(0.5, abs=0.01)


def test_selects_best_cutoff_per_stratum_within_false_rejection_bound(spark):
    rule = QualityRule("symbols", "n_symbols", "n_words", (0.5, 0.25, 0.1))
    # Symbol count per good document. The strictest cutoff rejects 1% of "plain" and 4% of "code";
    # at 4%, the upper confidence bound exceeds the allowed false rejection rate.
    symbol_counts = {
        "plain": [0] * 297 + [6] * 3,
        "code": [0] * 288 + [6] * 12,
        None: [0] * 300,
        "rare": [0] * 70,
    }
    rows, labels = [], []
    for stratum, counts in symbol_counts.items():
        for count, label in (
            [(count, 1) for count in counts] + [(8, 0)] * 60 + [(15, 0)] * 20
        ):
            labels.append((len(rows), label))
            rows.append(
                (len(rows), random_text_with_symbols(len(rows), count), stratum, "web")
            )
    metrics_df = measure_documents(table(spark, rows, DOCUMENT_SCHEMA))
    cutoffs = select_cutoffs(
        metrics_df,
        table(spark, labels, LABEL_SCHEMA),
        [rule],
        FalseRejectionGuarantee(0.05, 0.95),
    ).collect()
    # Zero rejections in 70 documents is enough for a single stratum, but not after a Bonferroni correction for four.
    assert 0.05 / 4 < cdf(0, 70, 0.05) < 0.05
    assert {row.stratum: row.cutoff for row in cutoffs} == {
        "plain": 0.1,
        "code": 0.25,
        None: 0.1,
    }
    for row in cutoffs:
        assert row.false_rejection_bound <= 0.05
        assert cdf(
            row.good_rejected, row.n_good, row.false_rejection_bound
        ) == pytest.approx(0.05 / 4)


def test_selects_cutoffs_for_both_rare_and_common_defects(spark):
    repetitive_text = " ".join(
        word for word in random_text("stutter", 20).split() for _ in range(3)
    )
    texts = (
        [random_text(i, 40) for i in range(500)]
        + [random_text_with_symbols(i, 30) for i in range(99)]
        + [repetitive_text]
    )
    labels = table(spark, [(i, int(i < 500)) for i in range(600)], LABEL_SCHEMA)
    cutoffs = QualityFilter().calibrate(documents(spark, texts), labels).collect()
    assert {row.rule for row in cutoffs} == {"symbols", "stutter"}
    assert sum(row.false_rejection_bound for row in cutoffs) <= 0.05
    assert sum(
        cdf(0, 500, row.false_rejection_bound) for row in cutoffs
    ) == pytest.approx(0.05)


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark, either_plan):
    texts = [random_text_with_symbols(i, 0 if i % 5 else 30) for i in range(200)]
    clean = random_text("clean", 30)
    noisy = random_text_with_symbols("junk", 30)
    edge_cases = [
        (None, clean),
        (None, noisy),
        (500, clean),
        (500, clean),
        (500, noisy),
        (501, None),
        (502, ""),
    ]
    docs = with_conflicting_columns(documents(spark, [*enumerate(texts), *edge_cases]))
    labels = table(
        spark,
        [(i, int(i % 5 > 0)) for i in range(200)] + [(None, 0), (1, None), (1, 1)],
        LABEL_SCHEMA,
    )
    filtered_df = QualityFilter().keep(docs, labels)
    assert filtered_df.columns == docs.columns
    assert collect_multiset(filtered_df) == collect_multiset(
        docs.filter("length(text) > 0 AND NOT contains(text, '#')")
    )


def test_only_base_rule_applies_without_labels(spark):
    docs = documents(spark, [random_text_with_symbols(0, 99), "short"])
    labels = table(spark, [], LABEL_SCHEMA)
    assert collect_multiset(
        QualityFilter().verdicts(docs, labels).select("doc_id", "kept")
    ) == {(0, True): 1, (1, False): 1}
    assert QualityFilter().keep(docs.limit(0), labels).isEmpty()


def test_saved_cutoffs_meet_guarantee_on_held_out_documents(spark, tmp_path):
    def generate_documents(seed, size):
        """Generate documents where every fifth is bad. Good ones usually have few symbols, but occasionally many."""
        rng = random.Random(seed)
        counts = [
            int(rng.expovariate(0.5)) if i % 5 else rng.randint(5, 40)
            for i in range(size)
        ]
        return documents(
            spark,
            [
                random_text_with_symbols(f"{seed} {i}", count)
                for i, count in enumerate(counts)
            ],
        )

    quality_filter = QualityFilter(
        guarantee=FalseRejectionGuarantee(false_rejection=0.05, loss_cost=0.0)
    )
    labels = table(spark, [(i, int(i % 5 > 0)) for i in range(1000)], LABEL_SCHEMA)
    quality_filter.calibrate(generate_documents(1, 1000), labels).write.parquet(
        f"{tmp_path}/cutoffs"
    )
    filtered_df = quality_filter.passing(
        generate_documents(2, 5000), spark.read.parquet(f"{tmp_path}/cutoffs")
    )
    num_good, num_bad = filtered_df.selectExpr(
        "count_if(doc_id % 5 > 0)", "count_if(doc_id % 5 = 0)"
    ).first()
    assert 0.95 * 4000 <= num_good < 4000 and num_bad < 0.2 * 1000


def test_small_label_set_computes_metrics_once_in_jvm_without_shuffle(
    spark, medium_dir
):
    filtered_df = QualityFilter().keep(
        read_corpus(spark, medium_dir, "documents"),
        read_quality_labels(spark, medium_dir),
    )
    plan = get_physical_plan(filtered_df)
    assert plan.count("Generate") == 1 and not re.search(
        "Python|Arrow|hashpartitioning", plan
    )
    assert collect_multiset(filtered_df.select("doc_id")) == collect_multiset(
        quality_verdicts(spark, medium_dir).filter("kept").select("doc_id")
    )


def test_quality_job_keeps_good_documents_and_drops_bad_ones(spark, medium_dir):
    verdicts = quality_verdicts(spark, medium_dir).join(
        read_quality_labels(spark, medium_dir), "doc_id"
    )
    pass_rates = dict(
        verdicts.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] < 0.6
