"""From raw documents to training sequences: filter, deduplicate lines and documents, decontaminate, and pack.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing ``labels`` and ``benchmark``.
All stages except the last return only the ``documents`` columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.llm.columns import WORD
from filmloom.llm.decontamination import decontaminate
from filmloom.llm.jaccard_join import drop_near_duplicates
from filmloom.llm.line_dedup import remove_repeated_lines
from filmloom.llm.packing import pack_sequences
from filmloom.llm.plans import PACKING_TOKENIZER
from filmloom.llm.quality import calibrate_cutoffs, apply_quality_rules
from filmloom.llm.tables import DOCUMENT_COLUMNS, load_corpus_table
from filmloom.llm.tokenizing import resolve_tokenizer_path
from filmloom.session import build_session
from filmloom.sources.workspace import scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones. IDs do not affect the result."""
    cutoffs = calibrate_cutoffs(docs, load_corpus_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(docs.select(*DOCUMENT_COLUMNS), cutoffs)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines. Drop documents that become empty, but keep those that were already empty."""
    deduplicated_df = remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        deduplicated_df.filter((F.col("n_removed") == 0) | F.col("text").rlike(WORD))
    )


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the smallest ID per group. Texts without words are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest. Null texts stay null."""
    return _recompute_n_chars(
        decontaminate(
            docs.select(*DOCUMENT_COLUMNS),
            load_corpus_table(spark, sf_dir, "benchmark"),
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 token IDs with their document spans. Null text becomes one EOS token."""
    return pack_sequences(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_similar_documents),
    ("decontamination", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each intermediate result as a Parquet table.

    The intermediate tables are released on exit, since packing checkpoints the encoded documents separately.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialise:
        for _, stage in filter_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and write the sequences."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    run(build_session("filmloom corpus"), args.data).write.parquet(args.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    main()
