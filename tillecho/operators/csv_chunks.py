"""Split large CSV files into record-aligned chunks without reading a whole file in one task.

Quoted cells can contain line breaks, so a segment's record boundaries cannot be determined in isolation.
Each segment is therefore scanned for both initial states, outside and inside quotes. Composing these
transitions in file order gives the actual state. If a segment starts mid-record, the remainder of that
record is appended to the chunk in which the record began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillecho.functions.cells import (
    ends_quoted,
    first_record,
    record_continuation_length,
)

_LINES_PER_SEGMENT = 4096


def chunk_by_record_boundary(lines: DataFrame) -> DataFrame:
    """Regroup lines of `text`, read from each `block` of a `file`, into chunks of complete records.

    Each chunk includes its file's `header` record and a `holds_header` flag for whether it contains it.
    """
    segments = _group_into_segments(lines)
    split_pos, text = F.col("carried"), F.col("text")
    return (
        segments.join(_find_record_boundaries(segments), ["file", "piece"])
        .select(
            "*",
            F.posexplode(
                F.array(F.left(text, split_pos), F.substr(text, split_pos + 1))
            ).alias("side", "part"),
        )
        .groupBy("file", "header", F.col("previous_chunk") + F.col("side"))
        .agg(
            _concat_in_order("piece", F.col("part")).alias("text"),
            F.bool_or(F.col("holds_header") & (F.col("side") == 1)).alias(
                "holds_header"
            ),
        )
        .select("file", "header", "holds_header", "text")
    )


def _group_into_segments(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive lines into one `text` per segment. `piece` is the sort key within a file."""
    segment_id = F.struct(
        "block", F.expr(f"place div {_LINES_PER_SEGMENT}").alias("number")
    )
    return (
        lines.withColumn("place", F.monotonically_increasing_id())
        .groupBy("file", segment_id.alias("piece"))
        .agg(_concat_in_order("place", F.concat("text", F.lit("\n"))).alias("text"))
    )


def _find_record_boundaries(segments: DataFrame) -> DataFrame:
    """Locate the header and count each segment's leading characters (`carried`) that belong to `previous_chunk`."""
    file_window = Window.partitionBy("file").orderBy("piece")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    text = F.col("text")
    summaries = segments.select(
        "file",
        "piece",
        ends_quoted(text, starts_quoted=False).alias("opens"),
        ends_quoted(text, starts_quoted=True).alias("stays"),
        record_continuation_length(text).alias("rest"),
        F.length(text).alias("length"),
        first_record(text).alias("first_record"),
    )

    # A segment with the same end state for both start states resets the quote state; only later toggles matter.
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    is_toggled = F.col("swapped")
    base_state = F.last(
        F.when(opens_quote == stays_quoted, opens_quote != is_toggled), ignorenulls=True
    ).over(file_window)
    return (
        summaries.withColumn(
            "swapped",
            F.count_if(opens_quote & ~stays_quoted).over(file_window) % 2 == 1,
        )
        .withColumn("ends_quoted", F.coalesce(base_state, F.lit(False)) != is_toggled)
        .withColumn(
            "carried",
            F.when(F.lag("ends_quoted").over(file_window), F.col("rest")).otherwise(0),
        )
        .select(
            "file",
            "piece",
            "carried",
            F.count_if(F.col("carried") < F.col("length"))
            .over(preceding_window)
            .alias("previous_chunk"),
            F.first("first_record", ignorenulls=True).over(file_window).alias("header"),
            (F.count("first_record").over(preceding_window) == 0).alias("holds_header"),
        )
    )


def _concat_in_order(order_col: str, text: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text.alias("text"))))["text"],
        "",
    )
