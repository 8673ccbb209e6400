"""Clean and tokenize raw documents for model training.

Each stage takes the Spark session, the previous stage's output and the input table folder. All but
the last preserve the input columns. See the docstrings of the underlying operators for how nulls,
empty texts, duplicate rows and empty tables are handled. Additional columns pass through
unchanged, regardless of their names.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.llm.bpe import encode
from burbuja.llm.decontamination import find_contamination
from burbuja.llm.documents import read_table
from burbuja.llm.line_dedup import remove_repeated_lines
from burbuja.llm.near_dedup import drop_near_duplicates
from burbuja.llm.queries import train_toxicity_model, load_word_tokenizer
from burbuja.llm.toxicity import score_toxicity
from burbuja.session import build_session
from burbuja.sources.warehouse import Output


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    model = train_toxicity_model(spark, sf_dir)
    return _run_with_isolated_columns(
        docs, lambda df: score_toxicity(df, model).filter("NOT toxic")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, update ``n_chars`` and drop documents that lose every line."""

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        deduped_df = remove_repeated_lines(df).filter(
            "n_removed_lines < n_lines OR n_lines = 0"
        )
        if "n_chars" not in df.columns:
            return deduped_df
        return deduped_df.withColumn(
            "n_chars", F.expr("if(n_removed_lines > 0, length(text), n_chars)")
        )

    return _run_with_isolated_columns(docs, deduplicate_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _run_with_isolated_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-tripped text, ``decoded``."""
    return encode(docs, load_word_tokenizer(), round_trip=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir``, writing each stage's output to Parquet.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output = Output(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = output.table(name)
        docs = (
            table.read()
            if table.exists
            else table.overwrite(stage(spark, docs, sf_dir))
        )
    return docs


def _run_with_isolated_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with pass-through columns temporarily renamed to avoid collisions."""
    core_columns = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in core_columns else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "source", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="folder that receives a table for each stage")
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.source, args.out_dir)


if __name__ == "__main__":
    main()
