"""Tests for near-duplicate clustering, using all-pairs comparison as the reference."""

import random
from unittest import mock

from burbuja.llm import inverted_join
from burbuja.llm.minhash import min_collisions
from burbuja.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from burbuja.llm.queries import near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.brute_force import near_duplicates
from tests.llm.samples import documents, make_text, replace_word


def test_handles_transitive_matches_threshold_boundary_and_edge_cases(spark):
    texts = [
        None,
        "",
        " \n",
        None,
        "Two words",
        "two\tWORDS",
        "two words É",
        "two words é",
    ]
    # The first pair shares 85 of 100 shingles (at the threshold); the second shares only 84.
    texts += [make_text(1, 104), make_text(1, 89), make_text(2, 104), make_text(2, 88)]
    texts += [
        " ".join(make_text(3, 400).split()[start : start + 100])
        for start in range(0, 120, 6)
    ]
    texts += [
        make_text(4, 80_000),
        make_text(4, 79_000),
        f"{make_text(4, 30_000)} {make_text(5, 30_000)}",
    ]
    texts_by_id = dict(zip(random.Random(7).sample(range(-50, 50), len(texts)), texts))
    result_df = find_near_duplicates(documents(spark, texts_by_id), 0.85)
    assert_same_rows(result_df, near_duplicates(texts_by_id, 85))


def test_large_cluster_matches_brute_force_without_comparing_all_pairs(
    spark, no_broadcast
):
    rng = random.Random(8)
    base_text = make_text(0, 150)
    texts = {}
    for i in range(900):
        texts[i] = (
            base_text if i < 700 else f"{make_text(0, 120)} {make_text(i, i % 40)}"
        )
        for _ in range(i % 6):
            texts[i] = replace_word(
                texts[i], rng.randrange(120), rng.choice(["the", f"typo{i}"])
            )
    with mock.patch.object(
        inverted_join, "_confirmed", wraps=inverted_join._confirmed
    ) as spy:
        result_df = find_near_duplicates(documents(spark, texts), 0.85)
    assert_same_rows(result_df, near_duplicates(texts, 85))
    n_compared = sum(call.args[0].distinct().count() for call in spy.call_args_list)
    assert n_compared < 20 * len(texts)


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c = (make_text(seed, 200) for seed in range(3))
    rows = [
        (None, a),
        (5, a + " more"),
        (5, b),
        (5, b),
        (6, b),
        (None, c),
        (7, None),
        (8, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df["doc_id", "text", "kept"],
        [(*rows[i], "own") for i in (1, 2, 5, 6, 7)],
    )


def test_repeated_near_duplicates_yield_one_result_per_input_row(spark):
    text = make_text(0, 200)
    other_text = make_text(1, 200)
    rows = [(1, text), *[(2, f"{text} more")] * 3, (2, text), (2, other_text)]
    expected = [
        (1, 196, 1, True),
        *[(2, 197, 1, False)] * 3,
        (2, 196, 1, False),
        (2, 196, 2, True),
    ]
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_job_matches_brute_force(spark, small):
    texts = dict(
        spark.read.parquet(f"{small}/documents.parquet")["doc_id", "text"].collect()
    )
    assert_same_rows(near_duplicate_groups(spark, small), near_duplicates(texts, 85))


def test_handles_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_min_collisions_follows_binomial_tail():
    assert [min_collisions(4, 0.5, rate) for rate in (0.06, 0.07, 0.32)] == [0, 1, 2]
    assert min_collisions(128, 1.0, 1e-7) == 128
