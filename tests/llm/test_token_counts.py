"""Tests that incremental token counts match a full re-encoding of the edited text."""

import random

from pyspark.sql import functions as F

from burbuja.llm.documents import create_local_dataframe
from burbuja.llm.token_counts import apply_edits, count_tokens
from tests.comparing import assert_same_rows
from tests.llm.samples import collect_by_id, documents, make_text

EDITS_SCHEMA = (
    "doc_id bigint, edits array<struct<start: int, length: int, replacement: string>>"
)


def run_apply_edits(spark, counts_df, edits, tokenizer):
    edits_df = create_local_dataframe(spark, edits.items(), EDITS_SCHEMA)
    return apply_edits(
        counts_df.drop("edits").join(edits_df, "doc_id", "left"), tokenizer
    )


def n_tokens(reference_tokenizer, text):
    return len(reference_tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_and_tree_sums_stay_exact_across_edit_rounds(spark, tokenizer, library):
    rng = random.Random(5)
    replacements = [
        "",
        " ",
        "\n\n",
        "\xa0",
        "'s",
        "\u0301",
        "x",
        "<|endof",
        "text|>",
        make_text(0, 70),
    ]
    texts = {i: make_text(i, rng.randrange(150)) for i in range(120)}
    counts_df = count_tokens(documents(spark, texts), tokenizer)
    for _ in range(3):
        edits = {}
        for i, text in texts.items():
            starts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 6)))
            edits[i] = [
                (
                    start,
                    min(next_start - start, rng.choice([0, 1, 200])),
                    rng.choice(replacements),
                )
                for start, next_start in zip(starts, [*starts[1:], len(text)])
            ]
            for start, length, replacement in reversed(edits[i]):
                texts[i] = texts[i][:start] + replacement + texts[i][start + length :]
        counts_df = run_apply_edits(spark, counts_df, edits, tokenizer)
    for i, row in collect_by_id(counts_df).items():
        assert (row.text, row.n_tokens) == (texts[i], n_tokens(library, texts[i]))
        for sums in row.token_tree:
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_edit_to_long_text_retokenizes_only_a_small_span(spark, tokenizer, library):
    counts_df = count_tokens(documents(spark, {1: make_text(1, 100_000)}), tokenizer)
    row = collect_by_id(
        run_apply_edits(spark, counts_df, {1: [(250_000, 3, "new words")]}, tokenizer)
    )[1]
    assert (
        row.n_tokens == n_tokens(library, row.text) and 0 < row.n_recounted_chars < 200
    )


def test_handles_edge_case_rows_and_malformed_edits(spark, tokenizer, library):
    cases = {
        1: (None, None, None),
        2: (None, [(5, 5, "new")], "new"),
        3: (
            "ab cd",
            [(None, 1, "x"), None, (1, None, "y"), (1, 1, None), (1, 0, "z")],
            "ayz cd",
        ),
        4: ("ab cd ef", [(3, 99, "!"), (-2, 6, "?")], "?!"),
        5: ("all gone", [(0, 8, "")], ""),
        6: ("tree is lost", [], "tree is lost"),
    }
    rows = [(i, cases[i][0]) for i in [*cases, 3]] + [(None, "")]
    counts_df = count_tokens(documents(spark, rows), tokenizer)
    corrupted_df = counts_df.withColumn(
        "token_tree", F.expr("if(doc_id = 6, NULL, token_tree)")
    )
    result_df = run_apply_edits(
        spark, corrupted_df, {i: case[1] for i, case in cases.items()}, tokenizer
    )
    expected = [cases[i][2] for i in [*cases, 3]] + [""]
    assert_same_rows(
        result_df["text", "n_tokens"], [(t, n_tokens(library, t)) for t in expected]
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    counts_df = count_tokens(documents(spark, []), tokenizer)
    assert run_apply_edits(spark, counts_df, {}, tokenizer).collect() == []
