"""Document quality scoring by the log-likelihood ratio of trusted text to the overall corpus.

Both are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). Only built-in functions are used.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burbuja.functions.arrays import json_literal
from burbuja.llm.documents import text_or_empty, expand_struct
from burbuja.llm.expressions import indices, let, ngram_at, array_sum
from burbuja.session import run_concurrently

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_OTHER_WHITE_SPACE = "\t\n\v\f\r"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"
# Log ratios are fixed-point integers with this many units per nat, so their sums are exact.
_LOG_RATIO_SCALE = 10_000


def fit_log_ratios(
    trusted: DataFrame,
    corpus: DataFrame,
    n_buckets: int = 2**16,
    prior_count: float = 10.0,
) -> list[int]:
    """Estimate each n-gram hash bucket's log-likelihood ratio of ``trusted`` to ``corpus``.

    Unigrams and bigrams get ``n_buckets`` each, and keep their case and punctuation. All texts in
    both tables are counted, including duplicates, with nulls treated as empty. The ratio is a
    bucket's trusted count over the count expected from the corpus. ``prior_count`` is added to both
    to smooth rare buckets toward zero. If either table has no words, all log ratios are zero.
    """
    trusted_counts, corpus_counts = run_concurrently(
        corpus.sparkSession,
        lambda: _bucket_counts(trusted, n_buckets),
        lambda: _bucket_counts(corpus, n_buckets),
    )
    if not any(corpus_counts):
        return [0] * len(corpus_counts)
    scale = sum(trusted_counts) / sum(corpus_counts)
    ratios = (
        (n + prior_count) / (m * scale + prior_count)
        for n, m in zip(trusted_counts, corpus_counts)
    )
    return [round(_LOG_RATIO_SCALE * math.log(ratio)) for ratio in ratios]


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[int], min_score: float = -0.1
) -> DataFrame:
    """Compute quality metrics and a keep flag for each full text, in one pass without a shuffle.

    Words are split on ASCII whitespace. The added columns are:

    - ``n_words``, and ``word_chars``, their total length in code points;
    - ``n_symbols``, the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by 5-grams that repeat within the text;
    - ``base_failed``: there are under ten words, or over 20% of them are in repeated 5-grams;
    - ``score``, the mean of the ``log_ratios`` from `fit_log_ratios` over the text's n-grams;
    - ``kept``: the base rules pass and the score is at least ``min_score`` (inclusive).

    Null or empty text gets zero for all counts and the score, and is not kept. ``doc_id`` is not
    read. A long text requires at most one sort of its 5-grams.
    """
    weights = json_literal(json.dumps(list(log_ratios)), "array<int>")
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(
                F.transform(words, lambda w: F.xxhash64(w)), _count_repeated_words
            ),
        }
        score = let(
            weights, lambda table: _mean_log_ratio(words, table, len(log_ratios) // 2)
        )
        count_cols = (count.cast("long").alias(name) for name, count in counts.items())
        return F.struct(*count_cols, score.alias("score"))

    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeats > MAX_REPEAT_PERCENT * n_words)
    return expand_struct(docs, let(_words(text), compute_metrics)).withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("score") >= min_score)}
    )


def _words(text: Column) -> Column:
    """Split text into words. A single-character delimiter is several times faster than a regex."""
    for space in _OTHER_WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _buckets_at(words: Column, i: Column, n_buckets: int) -> list[Column]:
    """Return the unigram and bigram buckets at ``i``. The last word pairs with the end of text."""
    unigram = F.xxhash64(words[i])
    bigram = F.xxhash64(words[i], F.get(words, i + 1))
    return [
        F.pmod(unigram, F.lit(n_buckets)),
        F.pmod(bigram, F.lit(n_buckets)) + n_buckets,
    ]


def _bucket_counts(docs: DataFrame, n_buckets: int) -> list[int]:
    exploded = docs.select(_words(text_or_empty()).alias("words")).select(
        "words", F.explode(indices(F.size("words"))).alias("i")
    )
    buckets = F.explode(F.array(*_buckets_at(F.col("words"), F.col("i"), n_buckets)))
    counts = dict(
        exploded.select(buckets.alias("bucket")).groupBy("bucket").count().collect()
    )
    return [counts.get(bucket, 0) for bucket in range(2 * n_buckets)]


def _mean_log_ratio(words: Column, weights: Column, n_buckets: int) -> Column:
    def score_position(i: Column) -> Column:
        unigram, bigram = _buckets_at(words, i, n_buckets)
        return weights[unigram] + weights[bigram]

    n_ngrams = F.greatest(F.size(words) * 2.0, F.lit(1.0))
    return array_sum(indices(F.size(words)), score_position) / (
        n_ngrams * _LOG_RATIO_SCALE
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(word_hashes: Column) -> Column:
    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            indices(F.size(starts)),
            lambda i: F.least(F.get(starts, i + 1) - starts[i], F.lit(REPEAT_WINDOW)),
        )

    def count_from_ngrams(ngram_hashes: Column) -> Column:
        indexed = F.transform(
            ngram_hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        n_covered = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(_count_duplicates(ngram_hashes) > 0, n_covered).otherwise(0)

    starts = indices(F.size(word_hashes) - REPEAT_WINDOW + 1)
    hashes = F.transform(
        starts, lambda i: F.xxhash64(*ngram_at(word_hashes, i, REPEAT_WINDOW))
    )
    return let(hashes, count_from_ngrams)
