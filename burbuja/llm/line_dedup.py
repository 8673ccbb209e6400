"""Removing runs of lines that the corpus has already shown, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burbuja.llm.documents import (
    document_key,
    join_findings,
    text_or_empty,
    expand_struct,
)
from burbuja.llm.expressions import indices, let, ngram_at

_TRIM_CHARS = " \t\r\f\v"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every run of ``window`` lines that has occurred before, in any document.

    Lines end at a line feed and are compared without the white space around them. Windows overlap
    and pass over blank lines. Of equal windows, the first by ``doc_id`` and then by position
    stays. Each later one covers its lines and the blank ones between them; covered stretches that
    overlap or follow one another are merged and cut out.

    Rewrites ``text`` and adds ``n_lines`` (those not blank), ``n_removed_lines`` (of these) and
    ``removed_spans``, with the ``first_line`` and ``last_line`` of each cut, counted from zero.

    A null text, an empty one and one with too few lines stay as they are. A text that loses all
    its lines is left blank. Null ids come after all others, and different texts under one id are
    ordered by their hashes. Rows equal in id and text are one document, not copies of each other.
    The work is linear in the length of a text.

    Only first occurrences are looked for, since all others are repeats. That is a minimum, which
    each task takes before the shuffle, so a window in every document costs no more than any other.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    occurrences = docs.select(document_key().alias("document"), "text").select(
        "document", F.posexplode(_window_hashes(window)).alias("position", "window")
    )
    originals = (
        occurrences.groupBy("window.forward", "window.backward")
        .agg(F.min(F.struct("document", "position")).alias("first"))
        .groupBy("first.document")
        .agg(F.collect_list("first.position").alias("positions"))
    )
    joined, found = join_findings(docs, originals)
    new_windows = F.coalesce(F.col(found)["positions"], F.array())
    cleaned = let(
        _split_lines(), lambda lines: _drop_repeated_windows(lines, new_windows, window)
    )
    return expand_struct(joined, cleaned).drop(found)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _window_hashes(window: int) -> Column:
    """128 bits for each window, since 64 would collide among billions."""

    def hashed(lines: list[Column]) -> Column:
        forward = F.xxhash64(*lines)
        backward = F.xxhash64(F.lit(1), *reversed(lines))
        return F.struct(forward.alias("forward"), backward.alias("backward"))

    return let(
        F.array_remove(F.transform(_split_lines(), _trim_line), ""),
        lambda filled: F.transform(
            indices(F.size(filled) - window + 1),
            lambda i: hashed(ngram_at(filled, i, window)),
        ),
    )


def _merged(starts: Column, window: int) -> Column:
    """The stretches, as ``first`` and ``last``, that windows at ascending ``starts`` cover."""

    def apart(earlier: Column, later: Column) -> Column:
        return F.coalesce(later - earlier > window, F.lit(True))

    opening = F.filter(starts, lambda start, i: apart(F.get(starts, i - 1), start))
    closing = F.filter(starts, lambda start, i: apart(start, F.get(starts, i + 1)))
    return F.zip_with(
        opening,
        closing,
        lambda a, b: F.struct(a.alias("first"), (b + window - 1).alias("last")),
    )


def _drop_repeated_windows(lines: Column, new_windows: Column, window: int) -> Column:
    numbers = indices(F.size(lines))

    def spread_out(spans: Column, first: str, last: str) -> Column:
        return F.flatten(
            F.transform(spans, lambda span: F.sequence(span[first], span[last]))
        )

    def cut(filled: Column, covered: Column) -> Column:
        spans = F.transform(
            covered,
            lambda span: F.struct(
                filled[span["first"]].alias("first_line"),
                filled[span["last"]].alias("last_line"),
            ),
        )
        kept = F.array_except(numbers, spread_out(spans, "first_line", "last_line"))
        rest = F.array_join(F.transform(kept, lambda i: lines[i]), "\n")
        return F.struct(
            F.when(F.size(covered) > 0, rest).otherwise(F.col("text")).alias("text"),
            F.size(filled).alias("n_lines"),
            F.size(spread_out(covered, "first", "last")).alias("n_removed_lines"),
            spans.alias("removed_spans"),
        )

    def among(filled: Column) -> Column:
        repeats = F.array_except(indices(F.size(filled) - window + 1), new_windows)
        covered = let(repeats, lambda starts: _merged(starts, window))
        return let(covered, lambda stretches: cut(filled, stretches))

    return let(F.filter(numbers, lambda i: _trim_line(lines[i]) != ""), among)
