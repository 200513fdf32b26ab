"""Lossless reading and writing of typed tables as CSV and JSON files.

Spark's defaults lose data on a round trip: they trim whitespace, read empty strings as null,
rewrite line breaks inside quotes and drop microseconds. The options here preserve all of these.
"""

from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_csv, from_json
from pyspark.sql.types import StructType

from martkit.functions import ColumnOrName
from martkit.sources.schemas import TEXT

# Holds the raw text of a corrupt record; null for valid records.
CORRUPT_RECORD_COLUMN = "registro"

FORMATS = ("csv", "json")

# Spark reads any CSV field equal to the null marker as null, so it must not collide with real data.
_NULL_MARKER = f"null-{uuid4().hex}"

_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "recursiveFileLookup": True,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]",
    "enableDateTimeParsingFallback": False,
}
_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": False,
    # At the default compression level, gzip takes longer than serializing the records.
    "zlib.compress.level": "THREE",
}
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FILE_LEVEL_OPTIONS = (
    "encoding",
    "lineSep",
    "header",
    "multiLine",
    "recursiveFileLookup",
)


@dataclass(frozen=True)
class FileFormat:
    """File format options for reading and writing a table.

    ``csv`` files have a header and use RFC 4180 quoting; an empty field is null, and ``""`` is an
    empty string. ``json`` files have one object per line; a missing field is null. They cannot
    start with a byte order mark, so specify the byte order in the encoding, as in ``UTF-16LE``.
    Dates and timestamps follow ISO 8601.

    Multiline CSV files are not splittable and are each read by one task, so deliver large tables
    as many files. With ``multi_line`` disabled, UTF-8 files are splittable, as JSON files are.

    ``compression`` is the codec for writing, such as ``gzip``, which greatly reduces file size. On
    read, the codec is inferred from each file's extension. Gzip files are not splittable.
    """

    name: str
    encoding: str = "UTF-8"
    separator: str = ","
    line_end: str = "\n"
    multi_line: bool = True
    compression: str = field(default="none", repr=False)

    def __post_init__(self):
        if self.name not in FORMATS:
            raise ValueError(f"the format must be one of {FORMATS}, not {self.name!r}")

    def write(
        self, df: DataFrame, folder: str, *, rows_per_file: int = 2_000_000
    ) -> None:
        """Write a DataFrame as files in a new folder."""
        if self.name == "csv" and self.line_end != "\n":
            raise ValueError("Spark would put that line end inside the values too")
        writer = df.write.options(
            **self._layout(), **_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
        )
        writer.save(folder, self.name, compression=self.compression)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read the files under a folder with ``schema``, appending ``CORRUPT_RECORD_COLUMN``.

        A record is corrupt if it cannot be parsed, a value does not match its type, or a CSV
        record has too few or too many fields. Spark parses only the columns that a query uses, so
        materialize all columns before checking for corrupt records. Extra decimal places are
        rounded. The read fails if a CSV header differs from the schema in column names or order.
        """
        reader = spark.read.options(**self._reading())
        return reader.load(folder, self.name, _add_corrupt_record_field(schema))

    def read_stream(
        self, spark: SparkSession, folder: str, schema: StructType
    ) -> DataFrame:
        """Like ``read``, but stream each file once, regardless of its modification time."""
        reader = spark.readStream.options(**self._reading(), maxFileAge="100000d")
        return reader.load(folder, self.name, _add_corrupt_record_field(schema))

    def parse(
        self,
        record: ColumnOrName,
        schema: StructType,
        datetime_format: str | None = None,
    ) -> Column:
        """Parse a raw record string into a struct, using the same rules as ``read``.

        In a corrupt record, values that match their types are kept and the rest are null.
        ``datetime_format`` is a pattern for dates and timestamps that overrides ISO 8601.
        """
        options = {
            key: str(v)
            for key, v in self._reading().items()
            if key not in _FILE_LEVEL_OPTIONS
        }
        if datetime_format:
            options |= {
                "dateFormat": datetime_format,
                "timestampNTZFormat": datetime_format,
            }
        parser = from_csv if self.name == "csv" else from_json
        return parser(record, _add_corrupt_record_field(schema).toDDL(), options)

    def _layout(self) -> dict[str, object]:
        base_options = {"encoding": self.encoding, "lineSep": self.line_end}
        return (
            base_options | _CSV_OPTIONS | {"sep": self.separator}
            if self.name == "csv"
            else base_options
        )

    def _reading(self) -> dict[str, object]:
        csv_options = {"nullValue": _NULL_MARKER, "multiLine": self.multi_line}
        return (
            self._layout() | _READ_OPTIONS | (csv_options if self.name == "csv" else {})
        )


def _add_corrupt_record_field(schema: StructType) -> StructType:
    return StructType(list(schema)).add(CORRUPT_RECORD_COLUMN, TEXT)
