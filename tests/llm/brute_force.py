"""Brute-force Python reference implementations of the corpus operators, for small inputs."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

from tests.helpers import components

WORD_PATTERN = re.compile(r"[^ \t-\r]+")
LICENSE_WORD_PATTERN = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def ngrams(items: list, length: int) -> list[tuple]:
    return [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]


def without_repeated_lines(texts: dict, window_size: int = 3) -> dict:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\r\f\v")
        ]
        duplicate_indices = set()
        for window in ngrams(nonblank_indices, window_size):
            content = tuple(lines[i].strip(" \t\r\f\v") for i in window)
            if content in seen:
                duplicate_indices.update(range(window[0], window[-1] + 1))
            seen.add(content)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ]
        cleaned[doc_id] = "\n".join(remaining_lines) if duplicate_indices else text
    return cleaned


def quality_measures(text: str | None) -> tuple:
    """Compute the quality metrics for a text.

    Return the counts of words, word characters, symbols, duplicate lines and words in
    duplicate 5-grams, and whether the text fails the base quality rules.
    """
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    counts = Counter(ngrams(words, 5))
    dup_positions = {
        i + k
        for i, ngram in enumerate(ngrams(words, 5))
        if counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(dup_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(dup_positions),
        failed,
    )


def license_blocks(
    text: str | None, templates, threshold: str = "0.8"
) -> set[tuple[int, int]]:
    """Compare every block with every template; return (word offset, template index) matches."""
    words = LICENSE_WORD_PATTERN.findall(lower_ascii(text))
    matches = set()
    for template_index, template in enumerate(templates):
        template_words = LICENSE_WORD_PATTERN.findall(lower_ascii(template.text))
        template_vocab = set(template_words)
        min_overlap = math.ceil(Fraction(threshold) * len(template_vocab))
        for start in range(0, len(words), len(template_words)):
            block = words[start : start + 2 * len(template_words)]
            if len(template_vocab.intersection(block)) >= min_overlap:
                if not template.verbatim or tuple(template_words) in ngrams(
                    block, len(template_words)
                ):
                    matches.add((start, template_index))
    return matches


def cited_licenses(text: str | None) -> tuple:
    """Return the word count and the license mentions' count, first and last offsets and labels."""
    names = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    words = LICENSE_WORD_PATTERN.findall(lower_ascii(text))
    mentions = {
        i: label
        for label, name in names.items()
        for i, ngram in enumerate(ngrams(words, len(name.split())))
        if " ".join(ngram) == name
    }
    labels = ",".join(sorted(set(mentions.values())))
    return (
        len(words),
        len(mentions),
        min(mentions, default=None),
        max(mentions, default=None),
        labels,
    )


def match_url_rule(url: str | None, rules) -> tuple:
    """Return the URL's host and path, and the name and verdict of the longest matching rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + path
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def page_ranks(edges: set[tuple], seeds: set, damping: float = 0.85) -> Counter:
    out_degrees = Counter(source for source, _ in edges)
    ranks = Counter()
    for _ in range(150):
        ranks, previous_ranks = Counter(dict.fromkeys(seeds, 1 - damping)), ranks
        for source, target in edges:
            ranks[target] += damping * previous_ranks[source] / out_degrees[source]
    return ranks


def shingle_set(text: str | None) -> frozenset:
    words = WORD_PATTERN.findall(lower_ascii(text))
    return frozenset(ngrams(words, min(5, len(words))) if words else [])


def near_duplicates(texts: dict, threshold_pct: int) -> list[tuple]:
    """Cluster documents by the Jaccard similarity of their shingle sets.

    Return each document's ID, its shingle count, the smallest ID in its cluster, and
    whether the two IDs are equal.
    """
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    inverted_index, edges = defaultdict(list), []
    for a, shingles in shingle_sets.items():
        for b, n_shared in Counter(
            b for shingle in shingles for b in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= threshold_pct * (
                len(shingles) + len(shingle_sets[b]) - n_shared
            ):
                edges.append((a, b))
        for shingle in shingles:
            inverted_index[shingle].append(a)
    clusters = components(set(shingle_sets), edges)
    return [
        (i, len(shingle_sets[i]), min(clusters[i]), i == min(clusters[i]))
        for i in shingle_sets
    ]


def window_similarities(text: str | None, items: dict) -> dict:
    """Return each item's maximum weighted shingle containment over item-sized sliding windows."""
    item_words = {
        i: tuple(re.findall(r"[^\W_]+", (t or "").lower())) for i, t in items.items()
    }
    frequencies = Counter(
        s for words in set(item_words.values()) for s in set(ngrams(words, 5))
    )
    weights = {
        shingle: round(1000 / n.bit_length()) for shingle, n in frequencies.items()
    }
    shingles = ngrams(re.findall(r"[^\W_]+", (text or "").lower()), 5)
    similarities = {}
    for item_id, words in item_words.items():
        item_shingles = set(ngrams(words, 5))
        if not item_shingles.isdisjoint(shingles):
            windows = (shingles[i : i + len(words) - 4] for i in range(len(shingles)))
            max_overlap = max(
                sum(weights[s] for s in item_shingles.intersection(window))
                for window in windows
            )
            similarities[item_id] = max_overlap / sum(weights[s] for s in item_shingles)
    return similarities
