"""CSV I/O: line-by-line validation of input feeds, and lossless exports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from burbuja.functions.parsing import is_well_formed, split_fields
from burbuja.schemas import GEOGRAPHY_FIELDS, SALE_FIELDS, ddl
from burbuja.sources.files import escape_glob, unique_name

ENCODINGS = ("UTF-8", "ISO-8859-1")
SEPARATORS = (",", ";")
SALES_HEADER = ",".join(SALE_FIELDS)

_PARTS_PREFIX = "archivo="
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# RFC 4180 quoting. An explicit lineSep stops the parser from normalizing line breaks in values.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def lossless_csv_writer(
    rows: DataFrame, rows_per_file: int = 1_000_000
) -> DataFrameWriter:
    """Return a CSV writer that preserves whitespace and distinguishes nulls from empty strings.

    Nulls are written as empty fields and empty strings as ``""``. Multiline CSV files are not
    splittable on read, so the number of rows per file is capped.
    """
    return rows.write.format("csv").options(
        **_LOSSLESS_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=rows_per_file,
    )


def read_exact_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read `lossless_csv_writer` output under ``path``, failing on malformed records."""
    # With the default nullValue, empty strings would also be read as null.
    return spark.read.options(
        **_LOSSLESS_CSV_OPTIONS,
        multiLine=True,
        nullValue=unique_name("null"),
        mode="FAILFAST",
        recursiveFileLookup=True,
    ).csv(path, schema=ddl(columns))


def read_lines(
    spark: SparkSession, paths: Sequence[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read LF- or CRLF-terminated lines into ``archivo`` (file name) and ``texto`` (line text).

    A path may also be an ``archivo=<name>`` folder of part files. Undecodable bytes become U+FFFD.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"the encoding must be one of {ENCODINGS}, not {encoding!r}")
    lines = spark.read.schema("value string").text(
        [escape_glob(p) for p in paths], lineSep="\n"
    )
    if encoding == "UTF-8":
        text = F.make_valid_utf8("value")
    else:
        text = F.decode(F.col("value").cast("binary"), encoding)
    decoded = lines.select(_file_name().alias("archivo"), text.alias("texto"))
    without_cr = F.expr(
        r"if(endswith(texto, '\r'), left(texto, length(texto) - 1), texto)"
    )
    return decoded.withColumn("texto", without_cr)


def parse_fields(lines: DataFrame, fields: Sequence[str], separator: str) -> DataFrame:
    """Split each non-empty line into string ``fields`` and add a ``well_formed`` flag."""
    line = F.col("texto")
    parsed = lines.filter(line != "").withColumn(
        "_fields", split_fields(line, separator)
    )
    is_valid = is_well_formed(line, separator, len(fields)).alias("well_formed")
    values = [F.get("_fields", i).alias(name) for i, name in enumerate(fields)]
    return parsed.select("archivo", "texto", is_valid, *values)


def well_formed(parsed: DataFrame) -> DataFrame:
    """Return the file name and fields of each line that `parse_fields` flagged as well formed."""
    return parsed.filter("well_formed").drop("texto", "well_formed")


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the file name and raw text of each line that `parse_fields` could not parse."""
    return parsed.filter("NOT well_formed").select("archivo", "texto")


def read_sales_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read sales exports with `parse_fields`, skipping the header wherever it occurs."""
    lines = read_lines(spark, paths).filter(F.col("texto") != SALES_HEADER)
    return parse_fields(lines, SALE_FIELDS, ",")


def read_geography_files(
    spark: SparkSession,
    paths: Sequence[str],
    encoding: str = "UTF-8",
    separator: str = ",",
) -> DataFrame:
    """Read geography files with `parse_fields`, skipping each file's first line."""
    if separator not in SEPARATORS:
        raise ValueError(
            f"the separator must be one of {SEPARATORS}, not {separator!r}"
        )
    lines = read_lines(spark, paths, encoding).withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_block": F.col("_metadata.file_block_start"),
            "_sequence": F.monotonically_increasing_id(),
        }
    )
    # The header is the first line of the block at offset zero, and a block never spans tasks.
    line_number = F.row_number().over(
        Window.partitionBy("_file", "_block").orderBy("_sequence")
    )
    data_lines = lines.withColumn("_line", line_number).filter(
        "_block > 0 OR _line > 1"
    )
    return parse_fields(data_lines, GEOGRAPHY_FIELDS, separator)


def _file_name() -> Column:
    """Return a line's source file name, or the ``archivo`` partition value for a part file."""

    def unescape(name: Column) -> Column:
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    path_suffix = F.substring_index("_metadata.file_path", "/", -2)
    is_partitioned = path_suffix.startswith(_PARTS_PREFIX)
    partition = F.substr(
        F.substring_index(path_suffix, "/", 1), F.lit(len(_PARTS_PREFIX) + 1)
    )
    name = F.when(is_partitioned, partition).otherwise(
        F.substring_index(path_suffix, "/", -1)
    )
    # The path is URI-encoded and Spark also escapes partition values, so decode those twice.
    unescaped = F.when(is_partitioned, unescape(unescape(name))).otherwise(
        unescape(name)
    )
    is_default_partition = is_partitioned & (name == _EMPTY_PARTITION)
    return (
        F.when(name.contains("%"), unescaped)
        .when(is_default_partition, "")
        .otherwise(name)
    )
