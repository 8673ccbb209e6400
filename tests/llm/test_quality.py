"""Tests for quality metrics and likelihood-ratio scoring. Low-quality texts are synthetic."""

import math

import pytest

from burbuja.llm.quality import fit_log_ratios, evaluate_quality
from burbuja.llm.queries import is_held_out, quality_verdicts
from tests.comparing import assert_same_rows
from tests.helpers import get_physical_plan
from tests.llm.brute_force import quality_measures
from tests.llm.samples import collect_by_id, documents, make_text

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_brute_force_on_edge_cases(spark):
    five_gram = make_text(0, 5)
    texts = [
        None,
        "",
        " \n\t\v\f\r",
        "a\xa0b \U0001f964 <#> |\n \n \nx\nx\nx\r\n",
        "a " * 6,
        make_text(1, 9),
        make_text(1, 10),
        # Repeated words make up exactly 20% of the first text and just over 20% of the second.
        f"{five_gram} {make_text(2, 40)} {five_gram}",
        f"{five_gram} {make_text(2, 39)} {five_gram}",
        f"{make_text(3, 100_000)}\n{make_text(3, 50)}",
    ]
    rows = [(None, text) for text in texts + texts[-2:]]
    scored_df = evaluate_quality(documents(spark, rows), [0, 0])
    assert_same_rows(
        scored_df.select(MEASURES), [quality_measures(text) for _, text in rows]
    )
    assert scored_df.filter("kept = base_failed OR score != 0").isEmpty()
    assert "Python" not in get_physical_plan(scored_df)


def test_score_is_mean_log_ratio_and_threshold_is_inclusive(spark):
    good_text = "a b c d e f g h i j"
    bad_text = "k l m n o p q r s t"
    corpus_df = documents(spark, {1: good_text, 2: bad_text, 3: None})
    ratios = fit_log_ratios(
        documents(spark, {1: good_text}), corpus_df, prior_count=0.5
    )
    scored = collect_by_id(evaluate_quality(corpus_df, ratios))
    assert scored[1].score == pytest.approx(math.log(1.5), abs=1e-4) and scored[1].kept
    assert (
        scored[2].score == pytest.approx(math.log(0.5), abs=1e-4) and not scored[2].kept
    )
    assert collect_by_id(
        evaluate_quality(corpus_df, ratios, min_score=scored[2].score)
    )[2].kept


def test_empty_input_yields_zero_log_ratios_and_no_rows(spark):
    empty_df = documents(spark, [])
    assert not any(fit_log_ratios(empty_df, documents(spark, {1: "a b"}), n_buckets=4))
    assert (
        evaluate_quality(
            empty_df, fit_log_ratios(empty_df, empty_df, n_buckets=4)
        ).collect()
        == []
    )


def test_quality_filter_generalizes_to_held_out_documents(spark, medium):
    docs_df = spark.read.parquet(f"{medium}/documents.parquet")
    labelled_df = docs_df.join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    ratios = fit_log_ratios(
        labelled_df.filter(~is_held_out()).filter("quality = 1"), docs_df
    )
    scored_df = evaluate_quality(labelled_df.filter(is_held_out()), ratios).filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        scored_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_quality_verdicts_metrics_match_brute_force(spark, small):
    texts = spark.read.parquet(f"{small}/documents.parquet")["doc_id", "text"].collect()
    expected = [(doc_id, *quality_measures(text)) for doc_id, text in texts]
    assert_same_rows(
        quality_verdicts(spark, small).select("doc_id", *MEASURES), expected
    )


def test_quality_verdicts_separates_labelled_classes(spark, small):
    labels_df = spark.read.parquet(f"{small}/labels.parquet")
    scored_df = (
        quality_verdicts(spark, small)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        scored_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
