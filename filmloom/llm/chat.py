"""Format conversations for fine-tuning as aligned text, token ids and loss masks.

Each turn is rendered as ``<turn>role<text>content</turn>``. The three markers are special tokens, so no
token crosses the boundary of a turn's text and the mask covers that text exactly.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from filmloom.llm.batches import to_record_batch, slice_batches
from filmloom.llm.columns import text_or_empty
from filmloom.llm.tokenizing import load_tokenizer
from filmloom.operators.lookup import Lookup, join_lookup

TURN_START, TEXT_START, TURN_END = MARKERS = ("<turn>", "<text>", "</turn>")

_MARKER_CHARS = len("".join(MARKERS))
_CHARS_PER_BATCH = 2**20
_PARTS_PER_SECTION = 2**32
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "formatted": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatFormat:
    """Formatting options. Loss is computed on text from ``learned_roles``, plus its end marker if ``learn_turn_end``.

    Conversations longer than ``max_chars`` are split into parts so they do not have to fit in a single task.
    """

    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    max_chars: int = 2**20


def format_conversations(
    turns: DataFrame, tokenizer_path: str, config: ChatFormat = ChatFormat()
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to ``formatted``, ``input_ids`` and ``loss_mask`` per conversation.

    Oversized conversations are split at turn boundaries into rows with ``is_whole`` false; concatenating them in
    ``part`` order gives the full text, ids and mask. A single turn is never split. Turns are sorted by number (nulls
    last), then by role and text. Duplicate rows are kept as repeated turns. A null role or text is treated as empty,
    and rows with a null id form one conversation. Other columns are ignored.
    """
    broadcast_tokenizer = turns.sparkSession.sparkContext.broadcast(
        load_chat_tokenizer(tokenizer_path)
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renderer = _ChatRenderer(broadcast_tokenizer.value, config)
        rows = (
            row
            for batch in slice_batches(batches, "text")
            for row in zip(*batch.to_pydict().values())
        )
        buffer, buffered_chars = [], 0
        for (conv_id, section), section_rows in groupby(rows, key=lambda row: row[:2]):
            for index, chunk in enumerate(
                _chunk_turns((row[2:] for row in section_rows), config.max_chars)
            ):
                formatted, ids, mask = renderer(chunk)
                buffer.append(
                    (
                        conv_id,
                        section * _PARTS_PER_SECTION + index,
                        not section,
                        formatted,
                        ids,
                        mask,
                    )
                )
                buffered_chars += len(formatted)
                if buffered_chars >= _CHARS_PER_BATCH:
                    yield to_record_batch(buffer, _FORMATTED_SCHEMA)
                    buffer, buffered_chars = [], 0
        yield to_record_batch(buffer, _FORMATTED_SCHEMA)

    keys = ["conv_id", "section"]
    partitioned_df = _with_sections(turns, config.max_chars).repartition(*keys)
    sorted_df = partitioned_df.sortWithinPartitions(
        *keys, F.asc_nulls_last("turn"), "role", "text"
    )
    return sorted_df.select(*keys, "role", "text").mapInArrow(
        render_partition, from_arrow_schema(_FORMATTED_SCHEMA)
    )


def load_chat_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a file and register the chat markers as additional special tokens."""
    tokenizer = load_tokenizer(path)
    tokenizer.add_special_tokens(list(MARKERS))
    return tokenizer


def unescape(text: str) -> str:
    """Reverse role and text escaping, which doubles backslashes and inserts one inside each special token."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse a formatted conversation back into its original (role, text) turns."""
    turns = [
        turn.removeprefix(TURN_START).split(TEXT_START)
        for turn in formatted.split(TURN_END)[:-1]
    ]
    return [(unescape(role), unescape(text)) for role, text in turns]


def _with_sections(turns: DataFrame, max_chars: int) -> DataFrame:
    """Add ``section``: 0 for unsplit conversations, or a 1-based bucket of turn numbers for oversized ones."""
    df = turns.select(
        *[F.col(name).cast("long") for name in ("conv_id", "turn")],
        *[text_or_empty(name).alias(name) for name in ("role", "text")],
        text_or_empty("conv_id").alias("conversation"),
    )
    total_chars = F.sum(F.length("role") + F.length("text") + _MARKER_CHARS).alias(
        "chars"
    )
    sizes = df.groupBy("conversation").agg(
        total_chars, F.min("turn").alias("low"), F.max("turn").alias("high")
    )
    joined_df = join_lookup(
        df, Lookup.of(sizes.where(F.col("chars") > max_chars)), ["conversation"]
    )
    num_sections = F.ceil(F.col("chars") / max_chars)
    turn_bucket = F.coalesce(
        F.width_bucket("turn", "low", "high", num_sections), F.lit(1)
    )
    section = (
        F.when(F.col("chars").isNull(), 0)
        .when(F.col("turn").isNull(), num_sections + 2)
        .otherwise(turn_bucket)
    )
    return joined_df.select("conv_id", section.alias("section"), "turn", "role", "text")


def _chunk_turns(turns: Iterable[Turn], max_chars: int) -> Iterator[list[Turn]]:
    """Chunk consecutive turns by ``max_chars``, which a section can exceed if its turn numbers are skewed."""
    chunk, chunk_chars = [], 0
    for role, text in turns:
        turn_chars = len(role) + len(text) + _MARKER_CHARS
        if chunk and chunk_chars + turn_chars > max_chars:
            yield chunk
            chunk, chunk_chars = [], 0
        chunk.append((role, text))
        chunk_chars += turn_chars
    yield chunk


class _ChatRenderer:
    """Renders turns, tokenizes the result once, and maps loss spans to token indices by binary search."""

    def __init__(self, tokenizer: Tokenizer, config: ChatFormat):
        self._tokenizer, self._chat = tokenizer, config
        special_tokens = [
            token.content
            for token in tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        self._needs_backslash = re.compile(
            rf"\\|(?={'|'.join(map(re.escape, special_tokens))})."
        )

    def __call__(self, turns: list[Turn]) -> tuple[str, np.ndarray, np.ndarray]:
        segments, loss_spans, length = [], [], 0
        for role, text in turns:
            header = TURN_START + self._escape(role) + TEXT_START
            content = self._escape(text)
            start = length + len(header)
            length = start + len(content) + len(TURN_END)
            segments += [header, content, TURN_END]
            if role in self._chat.learned_roles:
                loss_spans.append(
                    (
                        start,
                        length if self._chat.learn_turn_end else start + len(content),
                    )
                )
        formatted = "".join(segments)
        encoding = self._tokenizer.encode(formatted, add_special_tokens=False)
        mask = np.zeros(len(encoding), bool)
        for span in loss_spans:
            start_idx, end_idx = (
                bisect_left(range(len(encoding)), (pos,), key=encoding.token_to_chars)
                for pos in span
            )
            mask[start_idx:end_idx] = True
        return formatted, np.array(encoding.ids, np.int32), mask

    def _escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)
