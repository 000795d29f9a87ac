"""Parse CSV exports in which each file has its own header and column order.

Spark's CSV reader applies one schema to all input files, so each file is handled as a row instead.
Its content is split into blocks of records before the shuffle, and the blocks are repartitioned
before being split into cells, so that one large file does not cause a straggler task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from deskgauge.feeds import Feed
from deskgauge.functions.evaluation import once
from deskgauge.session import get_shuffle_partitions

# CSV dialect: comma delimiter, LF or CRLF line endings, and double quotes escaped by doubling in
# quoted cells. All quantifiers are possessive, so matching takes linear time and constant stack.
_QUOTED = r'(?:"[^"]*+")*+'
_CELL = _QUOTED + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_CELL}(?:,{_CELL})*+"
_CELL_AND_COMMA = rf"({_QUOTED}[^,]*+),"
# A quote opens a quoted value only at the start of a cell; elsewhere it is a literal character.
_OPEN_QUOTE = rf'^(?:{_QUOTED}(?!")[^,]*+,)*+{_QUOTED}"'

RECORDS_PER_BLOCK = 200
_BLOCK = rf"(?:{_RECORD}(?:\r?\n)*+){{1,{RECORDS_PER_BLOCK}}}+"


def first_record(text: Column) -> Column:
    """Extract the first record without its line ending, skipping leading empty lines."""
    return regexp_extract(text, _RECORD, 0)


def ends_in_open_quote(line: Column) -> Column:
    """Return whether ``line`` ends inside a quoted cell, assuming it starts a record."""
    return line.rlike(_OPEN_QUOTE)


def parse_feed_records(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's files into ``file_id`` and the declared fields as untrimmed strings.

    Empty cells, cells missing from short records and columns missing from the header all become
    null. Undeclared columns and extra cells are ignored.
    """
    positions = array(*(array_position("header", field) - 1 for field in feed.fields))
    records_df = _split_records(files_df, feed, layout=positions.cast("array<int>"))
    return records_df.select(
        "file_id",
        *(
            nullif(get("cells", col("layout")[i]), lit("")).alias(field)
            for i, field in enumerate(feed.fields)
        ),
    )


def parse_records_as_maps(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each of a feed's records into a ``members`` map of all columns in its file's header.

    Missing cells become empty strings. For duplicate column names, the first occurrence is used.
    """
    names = array_distinct("header")
    positions = transform(
        names, lambda name: array_position("header", name).cast("int") - 1
    )
    records_df = _split_records(
        files_df, feed, struct(names.alias("names"), positions.alias("positions"))
    )
    values = transform(
        "layout.positions", lambda pos: coalesce(get("cells", pos), lit(""))
    )
    return records_df.select(
        "file_id", map_from_arrays("layout.names", values).alias("members")
    )


def _split_records(files_df: DataFrame, feed: Feed, layout: Column) -> DataFrame:
    """Return one row per record, with its ``cells`` and the ``layout`` from its file's header."""
    content = col("content")
    text = when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )
    blocks = posexplode(regexp_extract_all("text", lit(_BLOCK), 0))
    records = posexplode(regexp_extract_all("block", lit(_RECORD), 0))
    return (
        files_df.filter(col("feed") == feed.name)
        .select("file_id", text.alias("text"))
        .withColumn("first_record", first_record(col("text")))
        .withColumn("header", _split_cells(col("first_record")))
        .withColumn("layout", layout)
        .select("file_id", "layout", blocks.alias("block_number", "block"))
        .repartition(
            get_shuffle_partitions(files_df.sparkSession), "file_id", "block_number"
        )
        .select("file_id", "layout", "block_number", records.alias("number", "record"))
        .filter(col("block_number") + col("number") > 0)
        .select("file_id", "layout", once(_split_cells(col("record"))).alias("cells"))
    )


def _split_cells(record: Column) -> Column:
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(_CELL_AND_COMMA), 1)
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(cell)
