import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from filmloom.llm import plans, plans_sql
from filmloom.llm.tables import DOCUMENT_COLUMNS, load_corpus_table
from filmloom.llm.tokenizing import resolve_tokenizer_path
from filmloom.sources.tables import literal_table, table_path
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import assert_same_rows, records, run_sql


def encode(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(plans.PACKING_TOKENIZER))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


def write_corpus(spark, output_dir, rows, benchmark_items=()):
    tables = {
        "documents": add_conflicting_columns(documents(spark, rows)),
        "labels": literal_table(spark, [], "doc_id bigint, quality int"),
        "benchmark": literal_table(
            spark, enumerate(benchmark_items), "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(output_dir, name))
    return str(output_dir)


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.quality_verdicts, plans_sql.QUALITY_COUNTS),
        (plans.benchmark_contamination, plans_sql.BENCHMARK_CONTAMINATION),
        (plans.near_duplicate_components, plans_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["quality", "contamination", "components"],
)
def test_report_matches_reference_sql(spark, data_dir, plan, statement):
    expected = run_sql(data_dir, statement)
    assert_same_rows(plan(spark, data_dir).select(*expected.column_names), expected)


def test_piece_checksums_match_document_token_ids(spark, data_dir):
    ids_by_doc = encode(
        load_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pieces = plans.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_text, other_text, footer, benchmark_item, long_text = (
        prose(rng, size) for size in (80, 80, 20, 20, 900)
    )
    rows = [
        (1, f"{clean_text}\n{footer}"),
        (2, f"{other_text}\n{footer}!"),
        (3, f"{clean_text}\n{footer}"),
        (4, other_text.upper().replace("É", "é")),
        (5, f"{prose(rng, 60)} {benchmark_item}"),
        (6, f"{long_text} {benchmark_item}"),
        (6, f"{long_text} {benchmark_item}"),
        (7, "again and " * 40),
        (None, null_id_text := prose(rng, 60)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    ids_by_doc = defaultdict(list)
    sequences_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [benchmark_item])
    )
    assert len(sequences_df.collect()) == sequences_df.count()
    for sequence in sorted(sequences_df.collect()):
        ids = np.frombuffer(sequence.input_ids, "<u4").tolist()
        for piece in sequence.pieces:
            ids_by_doc[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    assert ids_by_doc == encode(
        [rows[0], (2, other_text), (6, long_text), (None, null_id_text)]
    )


def test_every_stage_handles_empty_corpus(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [])
    docs_df = load_corpus_table(spark, corpus_dir, "documents")
    results = [stage(spark, docs_df, corpus_dir) for _, stage in corpus_pipeline.STAGES]
    assert [tuple(result.columns) for result in results[:-1]] == [DOCUMENT_COLUMNS] * 4
    assert not any(map(records, results))
