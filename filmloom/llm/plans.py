"""Predefined reports that each run one corpus operator, with default settings, on a full table in a data directory.

For operators with large outputs, the report returns hashes that can be used to compare runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.llm import pii_candidates, secret_scan
from filmloom.llm.decontamination import find_contamination
from filmloom.llm.html_extraction import extract_main_text
from filmloom.llm.jaccard_join import similar_components
from filmloom.llm.line_dedup import remove_repeated_lines
from filmloom.llm.packing import ID_BYTES, pack_sequences
from filmloom.llm.pii import find_personal_data, train_detector
from filmloom.llm.pii_examples import generate_labelled_examples
from filmloom.llm.quality import COUNT_COLUMNS, calibrate_cutoffs, apply_quality_rules
from filmloom.llm.spans import SpanPattern, count_spans, format_spans
from filmloom.llm.tables import load_corpus_table
from filmloom.llm.token_counts import count_tokens, load_piece_scores
from filmloom.llm.tokenizing import resolve_tokenizer_path

PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
COUNTING_MODEL = "piece_bpe_32k.model"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using cutoffs calibrated per language on ``labels``."""
    documents = load_corpus_table(spark, data_dir, "documents")
    quality_results = apply_quality_rules(
        documents,
        calibrate_cutoffs(documents, load_corpus_table(spark, data_dir, "labels")),
    )
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return quality_results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", broken_rules
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences with a consistent source mixture and return each piece's position."""
    return explode_pieces(
        pack_sequences(
            load_corpus_table(spark, data_dir, "documents"),
            resolve_tokenizer_path(PACKING_TOKENIZER),
        )
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the CRC-32 of the piece's slice of ``input_ids``."""
    token_ids = F.expr(
        f"substring(input_ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    )
    pieces = sequences.select("sequence_id", "input_ids", F.inline("pieces"))
    checksum = F.crc32(token_ids).alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, unigram token count and log-probability."""
    return count_tokens(
        load_corpus_table(spark, data_dir, "documents"),
        load_piece_scores(resolve_tokenizer_path(COUNTING_MODEL)),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's spans of personal data, with counts and a digest of those that fixed patterns find."""
    detector = train_detector(generate_labelled_examples(spark))
    detections = find_personal_data(
        load_corpus_table(spark, data_dir, "documents"), detector
    )
    return _build_span_report(detections, pii_candidates.BASE_PATTERNS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each document's text and removed line count."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).select("doc_id", "n_removed", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and a hash of the matched item ids."""
    documents, benchmark = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    texts = extract_main_text(load_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id in its connected component (Jaccard >= 0.8)."""
    return similar_components(load_corpus_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a hash of the base pattern matches."""
    detections = secret_scan.scan_secrets(
        load_corpus_table(spark, data_dir, "documents")
    )
    return _build_span_report(detections, secret_scan.BASE_PATTERNS)


def _build_span_report(
    detections: DataFrame, base_patterns: Sequence[SpanPattern]
) -> DataFrame:
    return detections.select(
        "doc_id",
        *[
            count_spans("base_spans", pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in base_patterns
        ],
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
