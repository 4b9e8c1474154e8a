"""Split CSV text into records and fields.

Spark's CSV reader assumes one header for all files, cannot distinguish an unclosed quote from a valid field, and
reads a multiline file in a single task. All three limitations affect the film files, so records are split with
regular expressions. The quantifiers are possessive, which keeps matching linear on any input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.sources.workspace import pin

# An unclosed quote turns the rest of the file into one record, which may be too large for a single value.
# Malformed records are therefore stored in numbered chunks of this length.
PIECE_CHARS = 2**20

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
# A quote is special only at the start of a field; an unclosed quote extends to the end of the text.
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_PLAIN_TEXT}'
_RECORD = rf"(?!\A\x{{FEFF}}|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'


def split_records(content: Column) -> Column:
    """Split a file's content into records, dropping the byte-order mark, line endings and empty lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def unquoted(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD, 2)),
    ).otherwise(field)


def ends_inside_quotes(text: Column) -> Column:
    """Return whether a field, line or record ends with a quote still open."""
    return text.rlike(_ENDS_INSIDE_QUOTES)


def split_into_chunks(text: Column, offset: Column) -> Column:
    """Explode a non-empty record fragment starting at character ``offset`` into (``piece``, ``text``) rows."""

    def build_chunk(chunk_index: Column) -> Column:
        start = F.greatest(chunk_index * PIECE_CHARS - offset, F.lit(0))
        length = (chunk_index + 1) * PIECE_CHARS - offset - start
        chunk_text = F.substring(text, start.cast("int") + 1, length.cast("int"))
        return F.struct(
            chunk_index.cast("int").alias("piece"), chunk_text.alias("text")
        )

    first_chunk, last_chunk = (
        F.floor(position / PIECE_CHARS)
        for position in (offset, offset + F.length(text) - 1)
    )
    return F.inline(F.transform(F.sequence(first_chunk, last_chunk), build_chunk))


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Reassemble records from files whose blocks were read line by line in parallel.

    Expects ``file``, ``file_size``, ``block``, ``line_no`` (increasing within a block) and ``line``. Returns ``file``,
    a zero-based ``record_no``, ``record``, and ``piece``, which is null unless the record has an unclosed quote.
    No window partition is larger than one block or the list of a file's blocks.
    """
    fragments = pin(_merge_lines_within_blocks(lines))
    is_complete = ~F.col("continued") & ~F.col("unfinished")
    position_cols = ["file", "block", "line_no"]
    records = fragments.filter(is_complete).select(
        *position_cols, F.lit(None).cast("int").alias("piece"), "text"
    )
    records = records.unionByName(
        pin(_merge_across_blocks(fragments.filter(~is_complete)))
    )
    record = F.when(
        F.col("piece").isNull(), F.regexp_replace("text", r"\r\z", "")
    ).otherwise(F.col("text"))
    return _number_records(
        records.select(*position_cols, "piece", record.alias("record")).filter(
            F.col("record") != ""
        )
    )


def _number_records(records: DataFrame) -> DataFrame:
    """Number records within each block, offset by the count of records that start in the file's earlier blocks."""
    record_count = F.count_if(F.zeroifnull("piece") == 0)
    block_counts = records.groupBy("file", "block").agg(record_count.alias("begun"))
    block_offset = F.sum("begun").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("begun")
    offsets = Lookup.of(
        block_counts.select("file", "block", block_offset.alias("earlier"))
    )
    number_in_block = record_count.over(
        Window.partitionBy("file", "block").orderBy("line_no")
    )
    joined = join_lookup(records, offsets, ["file", "block"], "inner", hot={})
    return joined.select(
        "file",
        (F.col("earlier") + number_in_block - 1).alias("record_no"),
        "piece",
        "record",
    )


def _merge_lines_within_blocks(lines: DataFrame) -> DataFrame:
    """Concatenate the lines that belong to the same record within each block.

    Whether a block starts inside quotes is not known up front, so the quote state is tracked for both cases.
    Chaining the blocks' end states in file order then determines which case applies.
    """
    block_window = Window.partitionBy("file", "block").orderBy("line_no")
    file_window = Window.partitionBy("file").orderBy("block")
    transitions = {
        "open_if_closed": ends_inside_quotes(F.col("line")),
        "open_if_open": ends_inside_quotes(F.concat(F.lit('"'), "line")),
    }
    lines = _accumulate_quote_state(lines.withColumns(transitions), block_window)
    blocks = lines.groupBy("file", "file_size", "block").agg(
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        *[F.max_by(name, "line_no").alias(name) for name in transitions],
    )
    # The line reader drops the three-byte byte-order mark and does not report whether the last line had a line feed.
    unaccounted_bytes = F.col("file_size") - F.sum("bytes").over(
        Window.partitionBy("file")
    )
    start_states = _accumulate_quote_state(blocks, file_window).select(
        "file",
        "block",
        F.lag("open_if_closed", default=False).over(file_window).alias("starts_open"),
        unaccounted_bytes.isin(0, 3).alias("final_line_feed"),
    )
    return (
        join_lookup(lines, Lookup.of(start_states), ["file", "block"], "inner", hot={})
        .withColumn(
            "unfinished", F.expr("if(starts_open, open_if_open, open_if_closed)")
        )
        .withColumn(
            "continued",
            F.coalesce(F.lag("unfinished").over(block_window), "starts_open"),
        )
        .withColumn("part", F.count_if(~F.col("continued")).over(block_window))
        .groupBy("file", "final_line_feed", "block", "part")
        .agg(
            F.min("line_no").alias("line_no"),
            F.bool_and("continued").alias("continued"),
            F.bool_and("unfinished").alias("unfinished"),
            _concat_ordered("line_no", "line", "\n"),
        )
    )


def _merge_across_blocks(fragments: DataFrame) -> DataFrame:
    """Reassemble records that cross a block boundary: one row each, or one row per chunk for an unclosed quote."""
    position_cols = ["file", "block", "line_no"]
    file_window = Window.partitionBy("file").orderBy("block", "line_no")
    record_window = Window.partitionBy("file", "crossing")
    has_line_feed = F.lead("block").over(file_window).isNotNull() | F.col(
        "final_line_feed"
    )
    fragment_metadata = (
        fragments.withColumn("chars", F.length("text"))
        .withColumn(
            "ending", F.when(F.col("unfinished") & has_line_feed, "\n").otherwise("")
        )
        .withColumn("crossing", F.count_if(~F.col("continued")).over(file_window))
        .withColumn("never_closed", F.bool_and("unfinished").over(record_window))
        .withColumn(
            "before",
            F.sum(F.col("chars") + 1).over(record_window.orderBy("block"))
            - F.col("chars")
            - 1,
        )
        .select(*position_cols, "ending", "crossing", "never_closed", "before")
    )
    chunks = fragment_metadata.join(
        fragments.select(*position_cols, "text"), position_cols
    ).select(
        *position_cols,
        "crossing",
        "never_closed",
        split_into_chunks(F.concat("text", "ending"), F.col("before")),
    )
    return (
        chunks.withColumn("order", F.struct("block", "piece"))
        .groupBy(
            "file",
            "crossing",
            F.when(F.col("never_closed"), F.col("piece")).alias("piece"),
        )
        .agg(
            F.min("block").alias("block"),
            F.min_by("line_no", "block").alias("line_no"),
            _concat_ordered("order", "text", ""),
        )
        .drop("crossing")
    )


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote-state transition with the cumulative transition up to and including that row.

    A transition preserves the state, toggles it, or resets it to a fixed value. The result is therefore the value
    of the last reset, inverted once for every subsequent toggle.
    """
    if_closed = F.col("open_if_closed")
    if_open = F.col("open_if_open")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(if_closed == if_open, if_closed != flipped), ignorenulls=True
    ).over(window)
    return df.withColumn(
        "flipped", F.count_if(if_closed & ~if_open).over(window) % 2 == 1
    ).withColumns(
        {
            "open_if_closed": F.coalesce(last_reset, F.lit(False)) != flipped,
            "open_if_open": F.coalesce(last_reset, F.lit(True)) != flipped,
        }
    )


def _concat_ordered(order: str, text: str, separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order, text)))[text], separator
    ).alias("text")
