"""Tests for the toxicity model. The insults and group names in these texts are fictional."""

import random

import pytest

from burbuja.llm import toxicity
from burbuja.llm.documents import create_local_dataframe
from burbuja.llm.queries import toxicity_scores
from burbuja.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import documents, make_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_model_learns_interaction_between_insult_and_group_terms(spark):
    rng, texts, labels = random.Random(6), {}, {}
    vocabularies = ["zorkish", "vexil", "quorp"], ["wumps", "yerbs", "jaxen"]
    for i in range(2400):
        first, second = rng.choices(vocabularies, k=2)
        pair = (
            rng.sample(first, 2)
            if first is second
            else [rng.choice(first), rng.choice(second)]
        )
        texts[i], labels[i] = " ".join([*pair, make_text(i, 8)]), int(
            first is not second
        )
    docs_df = documents(spark, texts)
    model = fit_toxicity(
        docs_df,
        create_local_dataframe(spark, list(labels.items())[:2000], LABELS_SCHEMA),
    )

    def compute_accuracy(model):
        held_out = score_toxicity(docs_df.filter("doc_id >= 2000"), model).collect()
        return sum(row.toxic == labels[row.doc_id] for row in held_out) / len(held_out)

    linear_model = model._replace(
        machine=model.machine._replace(factors=0 * model.machine.factors)
    )
    assert compute_accuracy(model) > 0.95 and compute_accuracy(linear_model) < 0.65


def test_toxicity_scores_held_out_accuracy(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, medium).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_fit_and_score_handle_edge_case_rows(spark):
    rows = [(i, f"{make_text(i, 20)} {'vexil' * (i % 2)}") for i in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (62, "?!"),
        (None, "Vexil!"),
        (63, make_text(0, 500_000)),
        rows[1],
    ]
    labels = [(i, i % 2) for i in range(61)] + [(None, 1), (61, None), (1, 1), (99, 1)]
    docs_df = documents(spark, rows)
    scored = score_toxicity(
        docs_df,
        fit_toxicity(docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)),
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(row.toxic == ("vexil" in (row.text or "").lower()) for row in scored)


@pytest.mark.parametrize("max_examples, max_terms", [(40, 100_000), (1000, 500)])
def test_training_sample_respects_limits_with_duplicate_doc_ids(
    spark, monkeypatch, max_examples, max_terms
):
    original_fit = toxicity._fit

    def fit_with_limit_check(batches, **options):
        input_batches = list(batches)
        terms, labels = toxicity._read_examples(iter(input_batches))
        if len(labels) > max_examples or len(terms.columns) > max_terms:
            raise ValueError("the fitting task received too much")
        return original_fit(iter(input_batches), **options)

    monkeypatch.setattr(toxicity, "_fit", fit_with_limit_check)
    rows = [(i % 2, f"{make_text(i, 5)} {'vexil' * (i % 2)}") for i in range(600)]
    labels_df = create_local_dataframe(spark, [(0, 0), (1, 1)], LABELS_SCHEMA)
    model = fit_toxicity(documents(spark, rows), labels_df, max_examples, max_terms)
    assert score_toxicity(documents(spark, {1: "vexil"}), model).first().toxic


def test_model_fit_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity(
        documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []
    (row,) = score_toxicity(documents(spark, {1: "vexil"}), model).collect()
    assert not row.toxic
    assert (
        score_toxicity(documents(spark, {1: ""}), model, threshold=row.score)
        .first()
        .toxic
    )
