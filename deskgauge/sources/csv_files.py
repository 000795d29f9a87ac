"""Read CSV files from storage into the row format that ``csv_exports`` parses.

Each file is read line by line, with parallelism based on its size. It yields one row per split,
holding complete records preceded by the header, so no task has to hold an entire large file.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from deskgauge.feeds import Feed
from deskgauge.operators.joins import lookup
from deskgauge.operators.reshape import union_with_label
from deskgauge.scratch import stage
from deskgauge.sources.csv_exports import ends_in_open_quote, first_record

LINES_PER_CHUNK = 20_000

_FILE_KEY = ["feed", "file_id"]


def read_csv_files(spark: SparkSession, paths: Mapping[Feed, str]) -> DataFrame:
    """Read the files at each feed's path or glob as ``feed``, ``file_id`` and ``content``."""
    lines_df = union_with_label(
        "feed", {feed.name: _read_lines(spark, path) for feed, path in paths.items()}
    )
    # Stage the lines so the generated line numbers stay stable across all the passes below.
    lines_df = stage(lines_df, "csv-lines").withColumn(
        "chunk", struct("block", expr(f"number div {LINES_PER_CHUNK}").alias("within"))
    )
    sorted_lines = sort_array(collect_list(struct("block", "number", "line")))["line"]
    splits_df = (
        lookup(lines_df, _assign_chunks_to_splits(lines_df), [*_FILE_KEY, "chunk"])
        .groupBy(*_FILE_KEY, "piece")
        .agg(concat(array_join(sorted_lines, "\n"), lit("\n")).alias("body"))
    )
    is_first_split = col("piece") == 1
    headers_df = splits_df.filter(is_first_split).select(
        *_FILE_KEY, first_record(col("body")).alias("header")
    )
    content = concat_ws("\r\n", when(~is_first_split, col("header")), "body")
    return lookup(splits_df, headers_df, _FILE_KEY).select(
        *_FILE_KEY, content.alias("content")
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
        col("value").alias("line"),
    )


def _assign_chunks_to_splits(lines_df: DataFrame) -> DataFrame:
    """Assign each chunk a 1-based split number in the ``piece`` column.

    A chunk starts a new split unless it begins inside a quoted cell. Each chunk is evaluated from
    both initial states, outside and inside quotes. It either preserves the state, toggles it or
    resets it to a fixed value, so a running window can derive the actual state.
    """
    line = col("line")
    line_transition = struct(
        "number",
        ends_in_open_quote(line).alias("from_outside"),
        ends_in_open_quote(concat(lit('"'), line)).alias("from_inside"),
    )

    def ends_in_quotes(starts_in_quotes: bool) -> Column:
        def apply_transition(in_quotes: Column, transition: Column) -> Column:
            return when(in_quotes, transition["from_inside"]).otherwise(
                transition["from_outside"]
            )

        return aggregate("moves", lit(starts_in_quotes), apply_transition)

    file_window = Window.partitionBy(*_FILE_KEY)
    running_window = file_window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle_count = col("flips")
    reset_offset = last(
        when(from_outside == from_inside, from_outside.cast("int") + toggle_count),
        ignorenulls=True,
    )
    # An unclosed quote is a literal character, so no cell extends past the file's last quote.
    last_quoted_chunk = F.max(when(col("has_quote"), col("chunk"))).over(file_window)
    prev_ends_in_quotes = lag("ends_inside", default=False).over(
        file_window.orderBy("chunk")
    )
    return (
        lines_df.groupBy(*_FILE_KEY, "chunk")
        .agg(
            sort_array(collect_list(when(line.contains('"'), line_transition))).alias(
                "moves"
            ),
            bool_or(~line.isin("", "\r")).alias("has_text"),
        )
        .withColumns(
            {"from_outside": ends_in_quotes(False), "from_inside": ends_in_quotes(True)}
        )
        .withColumn("has_quote", size("moves") > 0)
        .withColumn("flips", count_if(from_outside & ~from_inside).over(running_window))
        .withColumn(
            "ends_inside",
            (coalesce(reset_offset.over(running_window), lit(0)) + toggle_count) % 2
            == 1,
        )
        .withColumn(
            "runs_on", prev_ends_in_quotes & (col("chunk") <= last_quoted_chunk)
        )
        .withColumn("has_begun", bool_or("has_text").over(running_window))
        .filter("has_begun")
        .select(
            *_FILE_KEY,
            "chunk",
            count_if(~col("runs_on")).over(running_window).alias("piece"),
        )
    )
