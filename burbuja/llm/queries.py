"""Jobs that run the corpus operators on a directory of tables, using production settings.

The directory contains ``documents``, ``labels``, ``pages`` and ``benchmark`` as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.llm.bpe import encode
from burbuja.llm.decontamination import find_contamination
from burbuja.llm.documents import create_local_dataframe, read_table, text_or_empty
from burbuja.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from burbuja.llm.licenses import scan_licenses
from burbuja.llm.line_dedup import remove_repeated_lines
from burbuja.llm.near_dedup import find_near_duplicates
from burbuja.llm.quality import fit_log_ratios, evaluate_quality
from burbuja.llm.sharding import (
    document_size,
    even_capacities,
    open_shards,
    read_shards,
    reshard,
)
from burbuja.llm.tokenizer import Tokenizer
from burbuja.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from burbuja.llm.url_filter import filter_pages
from burbuja.operators.joins import semi_join_ids
from burbuja.sources.scratch import scratch_path

# URL filter rules as (host, path, verdict) tuples.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def load_word_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the lowercase BPE tokenizer with end-of-word markers.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def is_held_out() -> Column:
    """Return a predicate that is true for the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence and reporting removed spans."""
    deduped_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "removed_spans"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and verdicts, using documents labelled high quality as a reference."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    reference_docs = semi_join_ids(
        docs, read_table(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts_df = evaluate_quality(docs, fit_log_ratios(reference_docs, docs))
    return verdicts_df.select("doc_id", *count_cols, "base_failed", "kept", "score")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. *Base* licenses are those cited by name."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = scan_licenses(docs, LICENSE_NAMES + LICENSE_NOTICES)
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(LICENSE_NAMES)
    )
    positions = F.array_distinct(F.flatten(name_matches["quoted_at"]))
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(positions).cast("long").alias("n_base"),
        F.array_min(positions).cast("long").alias("first_word"),
        F.array_max(positions).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(name_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        "score",
        "matches",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, known_links: DataFrame | None = None
) -> DataFrame:
    """Return each page's verdict from `URL_RULES`, falling back to host reputation."""
    rules_df = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = filter_pages(
        read_table(spark, data_dir, "pages"), rules_df, known_links=known_links
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40, out_dir: str | None = None
) -> DataFrame:
    """Rebalance shards to roughly equal byte sizes and return each document's shard and slot."""
    source_shards = open_shards(spark, f"{data_dir}/documents.parquet")
    target_dir = out_dir or scratch_path(spark, "shards")
    return read_shards(
        spark,
        reshard(
            spark, source_shards, even_capacities(source_shards, n_shards), target_dir
        ),
    ).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode(docs, load_word_tokenizer(tokenizer_dir), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = F.col("toxic").cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), min_similarity=0.85
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, reporting matched items and positions."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination_df = find_contamination(docs, benchmark_df)
    return contamination_df.select("doc_id", "contaminated", "similarity", "leaks")
