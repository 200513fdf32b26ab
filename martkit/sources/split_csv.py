"""Parallel reads of large CSV files whose quoted fields may contain line breaks.

A task that starts in the middle of a multiline CSV file cannot tell whether it is inside quotes, so
Spark reads the whole file in one task. This module instead reads the file as lines, in *blocks* of
at most ``spark.sql.files.maxPartitionBytes``. Each block computes the quote state (inside or outside
quotes) at the end of every line for both possible initial states. A prefix scan over one summary
row per block then resolves the actual initial states. Only the lines of multiline records are
shuffled again, to be reassembled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    format_string,
    inline,
    lag,
    last,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    row_number,
    sort_array,
    struct,
    translate,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from martkit.operators.grouping import prepare_for_skew_join
from martkit.operators.ordered import OrderedGroups, sum_before
from martkit.sources.files import CORRUPT_RECORD_COLUMN, FileFormat
from martkit.sources.scratch import materialize

# Column containing each record's source file path.
FILE_COLUMN = "archivo"

# Encodings in which line terminator bytes never occur inside another character.
ENCODINGS = ("UTF-8", "ISO-8859-1", "US-ASCII")

_BLOCK_KEY = [FILE_COLUMN, "block"]


@dataclass(frozen=True)
class SplittableCsvReader:
    """Reader for CSV files in the given ``layout``, following the rules of ``FileFormat.read``.

    A quote is only special at the start of a field, so the one in ``5" pipe`` is a literal. An
    unclosed quote could consume the rest of the file, so a record is not reassembled if it ends
    inside quotes or spans multiple lines totalling more than ``max_record_bytes``. Each of its lines
    is returned as a corrupt record instead. Empty lines between records are skipped.
    """

    layout: FileFormat
    max_record_bytes: int = 16 << 20

    def __post_init__(self):
        if self.layout.name != "csv" or len(self.layout.separator) != 1:
            raise ValueError(
                "only CSV files with a separator of one character can be split"
            )
        if self.layout.encoding.upper() not in ENCODINGS:
            raise ValueError(f"only files in {ENCODINGS} can be split")

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a folder's files with ``schema``, plus ``CORRUPT_RECORD_COLUMN`` and ``FILE_COLUMN``."""
        return self.records(self._lines(spark.read, folder), schema)

    def stream_lines(self, spark: SparkSession, folder: str) -> DataFrame:
        """Stream raw lines, reading each file once. Pass each micro-batch to ``records``."""
        return self._lines(spark.readStream.option("maxFileAge", "100000d"), folder)

    def records(self, lines_df: DataFrame, schema: StructType) -> DataFrame:
        """Parse lines into records like ``read``. The input must be complete files in scan order."""
        text = col("text")
        is_multiline = col("continues") | col("unfinished")
        header = self.layout.separator.join(schema.names)
        matches_header = lower(translate(text, '"', "")) == header.lower()
        header_error = raise_error(
            format_string("%s lacks the header %s", FILE_COLUMN, lit(header))
        )
        is_data_line = (
            when(~col("is_header"), True)
            .when(matches_header, False)
            .otherwise(header_error)
        )
        lines_df = self._with_quoting(lines_df).where(is_data_line)
        single_line_df = lines_df.where(~is_multiline & (text != "")).select(
            FILE_COLUMN, text, lit(True)
        )
        null_record = struct(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        record = when(col("sound"), self.layout.parse(text, schema)).otherwise(
            null_record.withField(CORRUPT_RECORD_COLUMN, text)
        )
        raw_records_df = self._joined(lines_df.where(is_multiline)).union(
            single_line_df
        )
        return raw_records_df.select(inline(array(record)), FILE_COLUMN)

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, folder: str
    ) -> DataFrame:
        text = col("value")
        if self.layout.encoding.upper() == "ISO-8859-1":
            text = decode(text.cast("binary"), "ISO-8859-1")
        return reader.text(
            folder, lineSep=self.layout.line_end, recursiveFileLookup=True
        ).select(
            col("_metadata.file_path").alias(FILE_COLUMN),
            col("_metadata.file_block_start").alias("block"),
            make_valid_utf8(text).alias("text"),
        )

    def _with_quoting(self, lines_df: DataFrame) -> DataFrame:
        """Flag lines that start (``continues``) or end (``unfinished``) inside a quoted field."""
        text = col("text")
        block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line")
        line_transition = _quote_state_transition(
            self._ends_inside(text), self._ends_inside(concat(lit('"'), text))
        )
        identity = _quote_state_transition(lit(False), lit(True))
        transitions_df = lines_df.withColumn(
            "line", monotonically_increasing_id()
        ).withColumn(
            "after", when(text.contains('"'), line_transition).otherwise(identity)
        )
        line_states_df = materialize(
            _compose_transitions(transitions_df, _BLOCK_KEY, "line")
            .withColumn("before", coalesce(lag("after").over(block_window), identity))
            .withColumn(
                "is_header",
                (col("block") == 0) & (row_number().over(block_window) == 1),
            )
        )
        blocks_df = line_states_df.groupBy(*_BLOCK_KEY).agg(
            max_by("after", "line").alias("after")
        )
        file_window = Window.partitionBy(FILE_COLUMN).orderBy("block")
        starts_in_quotes = (
            lag("after.from_outside", default=False).over(file_window).alias("inside")
        )
        initial_states_df = materialize(
            _compose_transitions(blocks_df, [FILE_COLUMN], "block").select(
                *_BLOCK_KEY, starts_in_quotes
            )
        )

        def resolve_quote_state(col_name: str) -> Column:
            transition = col(col_name)
            return when(col("inside"), transition["from_inside"]).otherwise(
                transition["from_outside"]
            )

        return line_states_df.join(initial_states_df, _BLOCK_KEY).withColumns(
            {
                "continues": resolve_quote_state("before"),
                "unfinished": resolve_quote_state("after"),
            }
        )

    def _ends_inside(self, text: Column) -> Column:
        """Return whether ``text``, parsed from the start of a record, ends inside a quoted field."""
        separator = rf"\x{{{ord(self.layout.separator):x}}}"
        unclosed_field = '"(?:[^"]++|"")*+'
        closed_field = f'(?:{unclosed_field}"|(?!"))[^{separator}]*+{separator}'
        return text.rlike(rf"\A(?:{closed_field})*+{unclosed_field}\z")

    def _joined(self, lines_df: DataFrame) -> DataFrame:
        """Reassemble multiline records. Invalid ones stay as separate lines with ``sound`` false."""
        record_key = [FILE_COLUMN, "record"]
        ends_record = ~col("unfinished")
        ordered_lines = OrderedGroups.of(
            lines_df.select(*_BLOCK_KEY, "line", "text", "unfinished"),
            [FILE_COLUMN],
            ["block", "line"],
        )
        numbered_df = ordered_lines.with_running(
            record=sum_before(ends_record.cast("int"))
        ).rows
        record_bytes = F.sum(octet_length("text") + len(self.layout.line_end))
        is_valid = bool_or(ends_record) & (record_bytes <= self.max_record_bytes)
        validity_df = prepare_for_skew_join(
            numbered_df.groupBy(*record_key).agg(is_valid.alias("sound"))
        )
        flagged_df = materialize(numbered_df.join(validity_df, record_key))
        sorted_lines = sort_array(collect_list(struct("block", "line", "text")))
        reassembled_df = (
            flagged_df.where("sound")
            .groupBy(*record_key, "sound")
            .agg(array_join(sorted_lines["text"], self.layout.line_end).alias("text"))
        )
        columns = FILE_COLUMN, "text", "sound"
        return reassembled_df.select(*columns).union(
            flagged_df.where("NOT sound").select(*columns)
        )


def _quote_state_transition(from_outside: Column, from_inside: Column) -> Column:
    """Build a struct indicating whether text ends inside quotes, for each initial quote state."""
    return struct(from_outside.alias("from_outside"), from_inside.alias("from_inside"))


def _compose_transitions(
    transitions_df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Replace each row's ``after`` transition with the cumulative transition through that row.

    A transition preserves the state, flips it, or resets it to a constant. The current state is
    therefore determined by the last reset and the parity of the flips since then.
    """
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    from_outside = col("after.from_outside")
    from_inside = col("after.from_inside")
    flip_parity = col("odd")
    last_reset = last(
        when(from_outside == from_inside, from_outside != flip_parity), ignorenulls=True
    ).over(running_window)
    composed = _quote_state_transition(
        *(
            coalesce("settled", lit(initial_state)) != flip_parity
            for initial_state in (False, True)
        )
    )
    return (
        transitions_df.withColumn(
            "odd", count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
        )
        .withColumn("settled", last_reset)
        .withColumn("after", composed)
        .drop("odd", "settled")
    )
