"""License detection using an exact containment join between text blocks and templates.

The prefix, length and positional filters follow Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection" (2008). None of them introduces false negatives.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burbuja.llm.documents import (
    document_key,
    optimization_barrier,
    join_findings,
    create_local_dataframe,
    text_or_empty,
)
from burbuja.llm.expressions import find_all, indices, lower_ascii
from burbuja.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template

WORD_PATTERN = "[a-zA-Z0-9\x80-\U0010ffff]+"
# The templates are broadcast, so their total word count is capped.
MAX_TEMPLATE_WORDS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LICENSE_NAMES + LICENSE_NOTICES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Find all text blocks containing at least ``min_containment`` of a template's distinct words.

    ASCII letters are lowercased, and words are runs of digits, letters and non-ASCII characters.
    For each template, blocks start every *stride* words and are two strides long, where the stride
    is the template's length. Any passage of that length therefore fits entirely within some block,
    regardless of line wrapping, punctuation or word order. The threshold is inclusive.

    Adds ``n_words``; ``licenses``, the sorted distinct labels found; ``score``, the maximum
    containment or zero; and ``matches``. Each match has its block's ``first_word`` (zero-based),
    the ``template`` index, ``label``, ``containment`` and ``quoted_at``, the document word offsets
    of the template's verbatim occurrences in the block.

    Null or empty text has no words and no matches. IDs may be null or duplicated. Texts are scanned
    in full, but blocks are only extracted around a template's rarest words, and only matches are
    shuffled for aggregation.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    phrases = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if not phrases or not all(phrases) or sum(map(len, phrases)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need a word each, and at most {MAX_TEMPLATE_WORDS} in all"
        )

    words = find_all(lower_ascii(text_or_empty()), WORD_PATTERN)
    occurrences = docs.select(
        document_key().alias("document"), words.alias("words")
    ).select("*", F.posexplode_outer("words").alias("position", "token"))
    token_order = _sort_by_frequency(
        occurrences, {word for phrase in phrases for word in phrase}
    )
    token_ranks = {token: i for i, token in enumerate(token_order)}
    templates_df = create_local_dataframe(
        docs.sparkSession,
        [
            (i, *_build_template_row(template, phrase, token_ranks, min_containment))
            for i, (template, phrase) in enumerate(zip(templates, phrases))
        ],
        "template int, label string, verbatim boolean, wording array<string>, "
        "tokens array<string>, needed int",
    )

    matches = _verified(
        _find_candidate_blocks(occurrences, templates_df), templates_df, token_order
    )
    findings = matches.groupBy("document").agg(F.collect_set("match").alias("matches"))
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    joined, findings_col = join_findings(docs.withColumn("n_words", n_words), findings)
    sorted_matches = F.coalesce(F.sort_array(F.col(findings_col)["matches"]), F.array())
    summary = {
        "licenses": F.sort_array(F.array_distinct(sorted_matches["label"])),
        "score": F.coalesce(F.array_max(sorted_matches["containment"]), F.lit(0.0)),
        "matches": sorted_matches,
    }
    return joined.withColumns(summary).drop(findings_col)


def _sort_by_frequency(occurrences: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency."""
    in_vocabulary = occurrences.filter(F.col("token").isin(sorted(vocabulary)))
    counts = dict(in_vocabulary.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))


def _build_template_row(
    template: Template,
    phrase: list[str],
    token_ranks: Mapping[str, int],
    min_containment: float,
) -> tuple:
    tokens = sorted(set(phrase), key=token_ranks.__getitem__)
    threshold = 1 if template.verbatim else Fraction(str(min_containment))
    return (
        template.label,
        template.verbatim,
        phrase,
        tokens,
        math.ceil(threshold * len(tokens)),
    )


def _find_candidate_blocks(occurrences: DataFrame, templates: DataFrame) -> DataFrame:
    """Apply the prefix filter: a matching block must contain one of the template's rarest words."""
    prefix = F.slice("tokens", 1, F.size("tokens") - F.col("needed") + 1)
    prefix_index = templates.select(
        "template",
        "needed",
        F.size("wording").alias("stride"),
        F.explode(prefix).alias("token"),
    )
    stride = F.col("stride")
    stride_start = F.col("position") - F.col("position") % stride
    return (
        occurrences.join(F.broadcast(prefix_index), "token")
        .withColumn(
            "first_word", F.explode(F.array(stride_start - stride, stride_start))
        )
        .filter("first_word >= 0")
        .withColumn("block", F.slice("words", F.col("first_word") + 1, 2 * stride))
        .drop("words", "position", "stride")
    )


def _verified(
    blocks: DataFrame, templates: DataFrame, token_order: list[str]
) -> DataFrame:
    block_tokens = F.array_intersect(
        F.split(F.lit(" ".join(token_order)), " "), "block"
    )
    length_filter = F.size("held") >= F.col("needed")
    # Positional filter: all overlap lies at or after the first shared token, so enough must remain.
    n_remaining = F.size("held") - F.array_position("held", F.col("token")) + 1
    candidates = (
        blocks.withColumn("held", optimization_barrier(block_tokens))
        .filter(length_filter & (n_remaining >= F.col("needed")))
        .join(F.broadcast(templates.drop("needed")), "template")
        .withColumn(
            "n_shared",
            optimization_barrier(F.size(F.array_intersect("tokens", "held"))),
        )
    )
    contained = candidates.filter("n_shared >= needed").withColumn(
        "quoted_at", optimization_barrier(_verbatim_match_positions())
    )
    containment = (F.col("n_shared") / F.size("tokens")).alias("containment")
    match = F.struct("first_word", "template", "label", containment, "quoted_at")
    accepted = contained.filter(~F.col("verbatim") | (F.size("quoted_at") > 0))
    return accepted.select("document", match.alias("match"))


def _verbatim_match_positions() -> Column:
    block, phrase = F.col("block"), F.col("wording")
    starts = F.filter(
        indices(F.size(block)),
        lambda i: (block[i] == phrase[0])
        & (F.slice(block, i + 1, F.size(phrase)) == phrase),
    )
    return F.transform(starts, lambda i: F.col("first_word") + i)
