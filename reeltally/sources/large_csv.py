"""Parallel record assembly for multiline CSV files that are too large for a single task.

Spark splits a text file into blocks of whole lines, but a block alone doesn't show whether it
starts inside a quoted field. Each line is therefore evaluated for both initial quote states. The
state is propagated within each block and then across blocks, and each record's lines are merged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reeltally.operators.joins import union_by_name
from reeltally.operators.reuse import materialize

_QUOTED = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'^(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED}\z'

_FILE_KEYS = ("file_name", "path")
_BLOCK_KEYS = (*_FILE_KEYS, "block")
_IS_COMPLETE_RECORD = "NOT (begins_inside OR ends_inside)"


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``text`` of each record, excluding headers and empty records.

    ``lines`` must come directly from a text scan and have ``file_name``, ``path``, ``block`` (the
    block's offset in the file) and ``text`` columns.
    """
    annotated = materialize(_annotate_lines(lines))
    block_merged = _merge_fragments(
        annotated.filter(f"NOT ({_IS_COMPLETE_RECORD})"), _BLOCK_KEYS
    )
    # At most two fragments remain per block, so a single task can merge them for a whole file.
    file_merged = _merge_fragments(
        block_merged.filter(f"NOT ({_IS_COMPLETE_RECORD})"), _FILE_KEYS
    )
    records = union_by_name(
        df.select("file_name", "text", "is_header")
        for df in (
            annotated.filter(_IS_COMPLETE_RECORD),
            block_merged.filter(_IS_COMPLETE_RECORD),
            file_merged,
        )
    )
    return records.filter("NOT is_header AND text != ''").drop("is_header")


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the quote state transitions in ``window``, up to and including the current row.

    ``opens`` and ``stays`` indicate whether a row ends inside quotes when it starts outside or
    inside them, respectively. If the two are equal, the result is independent of the initial
    state, and only subsequent toggles affect it.
    """
    toggle_parity = F.count_if(F.expr("opens AND NOT stays")).over(window) % 2 == 1
    resolved_state = F.last(
        F.expr("if(opens = stays, opens != _flipped, NULL)"), True
    ).over(window)
    return (
        transitions.withColumn("_flipped", toggle_parity)
        .withColumn("_settled", resolved_state)
        .withColumn("opens", F.expr("coalesce(_settled, false) != _flipped"))
        .withColumn("stays", F.expr("coalesce(_settled, true) != _flipped"))
        .drop("_flipped", "_settled")
    )


def _annotate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's position, header flag and quote state at its start and end."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line")
    file_window = Window.partitionBy(*_FILE_KEYS).orderBy("block")
    has_quotes = F.col("text").contains('"')
    line_transitions = lines.withColumns(
        {
            "line": F.monotonically_increasing_id(),
            "filled": ~F.col("text").isin("", "\r"),
            "carriage_return": F.col("text").endswith("\r"),
            "opens": has_quotes & F.col("text").rlike(_ENDS_IN_QUOTES),
            "stays": ~has_quotes | F.concat(F.lit('"'), "text").rlike(_ENDS_IN_QUOTES),
        }
    )
    line_states = _accumulate_quote_state(line_transitions, block_window)
    block_transitions = line_states.groupBy(*_BLOCK_KEYS).agg(
        F.expr("max_by(opens, line) AS opens"),
        F.expr("max_by(stays, line) AS stays"),
        F.expr("bool_or(filled) AS filled"),
        F.expr("min_by(carriage_return, line) AS carriage_return"),
    )
    block_states = _accumulate_quote_state(block_transitions, file_window).select(
        *_BLOCK_KEYS,
        F.lag("opens", 1, False).over(file_window).alias("entered_inside"),
        (F.count_if("filled").over(file_window) == 1).alias("has_header"),
        F.first("carriage_return").over(file_window).alias("crlf"),
    )
    resolved_lines = line_states.join(block_states, list(_BLOCK_KEYS)).withColumn(
        "ends_inside", F.expr("if(entered_inside, stays, opens)")
    )
    is_first_nonempty = F.col("filled") & (F.count_if("filled").over(block_window) == 1)
    return resolved_lines.select(
        *_BLOCK_KEYS,
        F.struct("block", "line").alias("position"),
        F.expr(
            "if(crlf AND carriage_return, left(text, length(text) - 1), text) AS text"
        ),
        (F.col("has_header") & is_first_nonempty).alias("is_header"),
        F.coalesce(F.lag("ends_inside").over(block_window), "entered_inside").alias(
            "begins_inside"
        ),
        "ends_inside",
    )


def _merge_fragments(fragments: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Append each fragment that starts inside quotes to the previous one with the same keys."""
    window = Window.partitionBy(*partition_keys).orderBy("position")
    record_id = F.count_if(~F.col("begins_inside")).over(window)
    return (
        fragments.withColumn("record", record_id)
        .groupBy(*partition_keys, "record")
        .agg(
            F.expr("min(position) AS position"),
            F.expr(r"listagg(text, '\n') WITHIN GROUP (ORDER BY position) AS text"),
            F.expr("bool_or(is_header) AS is_header"),
            F.expr("min_by(begins_inside, position) AS begins_inside"),
            F.expr("max_by(ends_inside, position) AS ends_inside"),
        )
    )
