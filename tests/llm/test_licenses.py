"""Tests for the containment join between text blocks and license templates."""

import random

import pytest

from burbuja.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template
from burbuja.llm.licenses import scan_licenses
from burbuja.llm.queries import license_findings
from tests.comparing import assert_same_rows
from tests.llm.brute_force import cited_licenses, license_blocks
from tests.llm.samples import collect_by_id, documents, make_text

TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(2)
    texts = {-1: None, -2: "", -3: f"{make_text(0, 60_000)} MIT license"}
    for i in range(150):
        # Randomly drop words from the notices to produce partial matches.
        words = [
            word
            for word in rng.choice(TEMPLATES).text.split()
            if rng.random() > i % 5 / 10
        ]
        texts[i] = "\n".join(
            [make_text(i, rng.randrange(60)), *words, make_text(-i, rng.randrange(9))]
        )
    rows_by_id = collect_by_id(
        scan_licenses(documents(spark, texts), min_containment=float(threshold))
    )
    actual = {
        i: {(m.first_word, m.template) for m in row.matches}
        for i, row in rows_by_id.items()
    }
    assert actual == {
        i: license_blocks(text, TEMPLATES, threshold) for i, text in texts.items()
    }
    assert 50 < sum(map(bool, actual.values())) < len(texts)


def test_matches_at_threshold_and_handles_null_and_duplicate_ids(spark):
    rows = [(None, "d c b a"), (None, "a b c"), (1, "a b c d e"), (1, "a b c d e")]
    result_df = scan_licenses(documents(spark, rows), [Template("x", "A b c d e")])
    expected = [(None, ["x"], 0.8), (None, [], 0.0), (1, ["x"], 1.0), (1, ["x"], 1.0)]
    assert_same_rows(result_df.select("doc_id", "licenses", "score"), expected)


def test_job_counts_each_license_mention_once(spark, tmp_path):
    texts = [
        None,
        "license MIT",
        "MIT_License, mit\nlicense; the Apache--License",
        "x GNU General Public License",
        "MİT license émit license mit\xa0license",
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = license_findings(spark, str(tmp_path)).drop(
        "labels", "score", "matches"
    )
    assert_same_rows(
        result_df, [(i, *cited_licenses(text)) for i, text in enumerate(texts)]
    )


def test_handles_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
