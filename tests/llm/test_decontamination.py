"""Tests for benchmark contamination detection, using synthetic benchmark items."""

import random

import pytest

from burbuja.llm import decontamination
from burbuja.llm.decontamination import find_contamination
from burbuja.llm.documents import create_local_dataframe
from burbuja.llm.queries import benchmark_leaks
from tests.comparing import assert_same_rows
from tests.helpers import get_physical_plan
from tests.llm.brute_force import window_similarities
from tests.llm.samples import collect_by_id, documents, make_text, replace_word

ITEMS_SCHEMA = "item_id bigint, text string"


def test_similarities_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ANCHORS_PER_SCAN", 100)
    rng = random.Random(9)
    boilerplate = "Which of the following is true of"
    items = {
        i: f"{boilerplate * (i % 2)} {make_text(-i, 10 + 3 * i)}?" for i in range(1, 21)
    }
    texts = {0: f"{boilerplate} {make_text(100, 30)}"}
    for i in range(1, 120):
        leak = items[1 + i % 20]
        for _ in range(i % 3):
            leak = replace_word(leak, rng.randrange(len(leak.split())), "changed")
        texts[i] = (
            f"{make_text(100 + i, rng.randrange(90))} {leak.upper()} {make_text(300 + i, i % 7)}"
        )
    docs_df = documents(spark, texts)
    benchmark_df = create_local_dataframe(spark, items.items(), ITEMS_SCHEMA)
    expected = {
        (i, item_id, similarity)
        for i, text in texts.items()
        for item_id, similarity in window_similarities(text, items).items()
        if similarity >= 0.8
    }

    def collect_leaks(**options):
        rows = find_contamination(docs_df, benchmark_df, **options).collect()
        return {
            (row.doc_id, leak.item_id, leak.similarity)
            for row in rows
            for leak in row.leaks
        }

    assert collect_leaks(radius=31) == expected and 50 < len(expected) < 110
    assert len(collect_leaks() & expected) >= 0.98 * len(expected)


@pytest.mark.parametrize("block_bits", [8, 16])
@pytest.mark.parametrize("radius", [7, 15])
def test_blocking_finds_all_fingerprints_within_hamming_radius(
    spark, radius, block_bits
):
    rng = random.Random(radius)
    schema = "passage int, size int, start int, fingerprint bigint"
    round_robin_bits = [block_bits * n % 64 + block_bits * n // 64 for n in range(20)]
    bit_flips = [round_robin_bits[:n] for n in range(20)] + [
        rng.sample(range(63), n % 20) for n in range(200)
    ]
    fingerprints = [
        (i, 9, 0, -12345 ^ sum(2**bit for bit in bits))
        for i, bits in enumerate(bit_flips)
    ]
    tables = create_local_dataframe(
        spark, fingerprints, schema
    ), create_local_dataframe(spark, fingerprints[:1], schema)
    matches_df = decontamination._match_within_radius(
        *tables, radius, block_bits
    ).select("passage")
    assert_same_rows(
        matches_df, [(i,) for i, bits in enumerate(bit_flips) if len(bits) <= radius]
    )


def test_block_width_increases_with_window_count():
    assert [decontamination._choose_block_width(n, 15) for n in (0, 1e3, 1e5, 1e9)] == [
        8,
        8,
        16,
        16,
    ]


def test_shared_passage_is_verified_once_with_per_document_offsets(spark, monkeypatch):
    passage_counts = []
    original_verified = decontamination._verified

    def verified_spy(candidates_df, passages_df, *args):
        passage_counts.append(passages_df.count())
        return original_verified(candidates_df, passages_df, *args)

    monkeypatch.setattr(decontamination, "_verified", verified_spy)
    monkeypatch.setattr(decontamination, "_BLOCK_WIDTHS", (16,))
    item = make_text(1, 20)
    shared_passage = f"{make_text(2, 20)} {item} {make_text(3, 20)}"
    docs_df = documents(
        spark, {i: f"{make_text(10 + i, 20 * i)} {shared_passage}" for i in range(60)}
    )
    result_df = find_contamination(
        docs_df, create_local_dataframe(spark, [(7, item)], ITEMS_SCHEMA)
    )
    assert all(
        row.leaks == [(7, 1.0, 0, 20 * i + 20)]
        for i, row in collect_by_id(result_df).items()
    )
    assert passage_counts == [1]


def test_handles_edge_case_documents_and_items(spark, no_broadcast):
    item = make_text(1, 14)
    long_item = make_text(2, 3000)
    items = [
        (9, item),
        (4, item.upper()),
        (5, None),
        (6, ""),
        (7, "too short"),
        (None, long_item),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, item),
        (4, f"x {item}, {item}"),
    ]
    # The first twelve words contain exactly eight of the item's ten shingles.
    rows += [
        (5, make_text(1, 12)),
        (6, make_text(1, 11)),
        (7, f"{make_text(3, 100_000)} {long_item}"),
        rows[4],
    ]
    result_df = find_contamination(
        documents(spark, rows), create_local_dataframe(spark, items, ITEMS_SCHEMA)
    )
    rows_by_id = collect_by_id(result_df)
    assert result_df.count() == len(rows) and rows_by_id[4].position == "own"
    assert {i for i, row in rows_by_id.items() if row.contaminated} == {None, 4, 5, 7}
    assert rows_by_id[4].leaks == [(4, 1.0, 0, 1)] and rows_by_id[7].leaks == [
        (None, 1.0, 0, 100_000)
    ]
    assert rows_by_id[5].similarity == 0.8


def test_job_matches_brute_force(spark, tiny):
    items = dict(
        spark.read.parquet(f"{tiny}/benchmark.parquet")["item_id", "text"].collect()
    )
    texts = spark.read.parquet(f"{tiny}/documents.parquet")["doc_id", "text"].collect()
    max_scores = {
        i: max(window_similarities(text, items).values(), default=0)
        for i, text in texts
    }
    result_df = benchmark_leaks(spark, tiny)
    assert_same_rows(
        result_df["doc_id", "contaminated"],
        [(i, s >= 0.8) for i, s in max_scores.items()],
    )
    assert max(max_scores.values()) == 1 and "Python" not in get_physical_plan(
        result_df
    )


def test_handles_empty_tables(spark):
    empty_df, single_item_df = (
        create_local_dataframe(spark, rows, ITEMS_SCHEMA)
        for rows in ([], [(1, make_text(1, 9))])
    )
    assert (
        not find_contamination(documents(spark, {1: make_text(1, 9)}), empty_df)
        .first()
        .contaminated
    )
    assert find_contamination(documents(spark, []), single_item_df).collect() == []
