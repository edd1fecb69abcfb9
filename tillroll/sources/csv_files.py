"""Readers and writers for order CSV files.

Files have one record per line and may be malformed, so they are read as text in parallel splits and
parsed here. Spark's CSV parser would silently repair stray quotes in lines that must be
quarantined, so it is used only for files with multiline fields.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.operators.coercion import rename_columns
from tillroll.operators.duplicates import ROW_KEY, with_row_key
from tillroll.operators.joins import join_lookup
from tillroll.operators.ranking import top_k_per_group, with_rank
from tillroll.runtime import storage
from tillroll.runtime.execution import stage, write_and_read
from tillroll.sources import tables

log = logging.getLogger(__name__)

LINES_TABLE = "order_csv_lines"
_UPLOAD_GLOB = "*.{csv,CSV,csv.gz}"

# A field is either fully quoted, with embedded quotes doubled, or does not start with a quote.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_RECORD_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{0,{len(schemas.HEADER_COLUMNS) - 1}}}\z"

_HAS_CONTENT = f"trim(line_text) != '' AND line_text != '{schemas.HEADER_LINE}'"
_IS_WELL_FORMED = f"line_text RLIKE r'{_RECORD_PATTERN}'"
_HAS_VALID_QUOTES = (
    rf"line_text RLIKE r'^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z'"
)
_MALFORMED_REASON_EXPR = f"IF({_HAS_VALID_QUOTES}, 'extra_field', 'bad_quote')"
_OUTCOME_EXPR = f"""CASE WHEN coalesce(trim(line_text), '') = '' THEN 'blank'
                    WHEN line_text = '{schemas.HEADER_LINE}' THEN 'header'
                    WHEN {_IS_WELL_FORMED} THEN 'record'
                    ELSE {_MALFORMED_REASON_EXPR} END"""
_SPLIT_FIELDS_EXPR = rf"""IF(contains(line_text, '"'),
                  regexp_extract_all(line_text || ',', r'\G({_FIELD_PATTERN}),'),
                  split(line_text, ','))"""

PREVIEW_ROWS = 5

# Multiline CSV files are not splittable, so cap the number of rows per file.
EXPORT_ROWS_PER_FILE = 2_000_000
_EXPORT_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to NUL, which would drop NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class DamagedExportError(ValueError):
    """Raised when a multiline CSV file cannot be parsed without losing records."""


def _has_lines_table(spark: SparkSession, path: str) -> bool:
    lines_path = tables.table_path(path, LINES_TABLE)
    return not storage.is_file(spark, path) and storage.exists(spark, lines_path)


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    glob_filter = None if storage.is_file(spark, path) else _UPLOAD_GLOB
    return spark.read.text(path, pathGlobFilter=glob_filter)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all uploads at `path` as `line_text` with source metadata columns.

    `path` is a CSV file or a folder. A folder's lines table takes precedence over its CSV files.
    """
    if _has_lines_table(spark, path):
        return tables.read_table(spark, path, LINES_TABLE)
    return _select_line_columns(_read_text(spark, path))


def read_numbered_lines(
    spark: SparkSession, path: str, predicate: str = "true"
) -> DataFrame:
    """Like `read_lines`, but filter by the SQL `predicate` and include `file_id` and `line_no`.

    CSV files are numbered from 1 in path order. Each task numbers the lines of its own split, and
    offsets from the cumulative line counts of the splits convert those to per-file line numbers.
    """
    if _has_lines_table(spark, path):
        return read_lines(spark, path).filter(predicate)

    text_df = _read_text(spark, path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )
    lines = stage(
        text_df.withColumn("line_text", F.expr(f"IF({predicate}, line_text, NULL)"))
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_path").orderBy("split")
    )
    splits = lines.groupBy("file_path", "split").agg(
        (running_count - F.max("serial")).alias("shift")
    )
    file_ids = with_rank(lines.select("file_path").distinct(), "file_path", "file_id")
    offsets = stage(splits.join(file_ids, "file_path"))
    return join_lookup(lines.dropna(), offsets, ["file_path", "split"]).selectExpr(
        "bigint(file_id) AS file_id",
        "serial + shift AS line_no",
        "line_text",
        "file_path",
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_lines`, but stream files as they are moved into `folder`."""
    if _has_lines_table(spark, folder):
        return tables.read_table_stream(spark, folder, LINES_TABLE)
    return _select_line_columns(
        tables.create_file_stream_reader(spark).text(
            folder, pathGlobFilter=_UPLOAD_GLOB
        )
    )


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr("_metadata.file_path", "value AS line_text")


def quarantine_malformed(spark: SparkSession, path: str, quarantine_dir: str) -> int:
    """Overwrite `quarantine_dir` with the malformed lines at `path` and return their count.

    Each row has the source file, line number, text and `reason`: `bad_quote` for an unclosed quote
    or text after a closing quote, otherwise `extra_field`.
    """
    malformed = read_numbered_lines(
        spark, path, f"{_HAS_CONTENT} AND NOT {_IS_WELL_FORMED}"
    )
    return write_and_read(
        malformed.withColumn("reason", F.expr(_MALFORMED_REASON_EXPR)), quarantine_dir
    ).count()


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines, malformed lines and header lines at any position in the file."""
    return lines.filter(f"{_HAS_CONTENT} AND {_IS_WELL_FORMED}")


def split_fields(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Split `filter_record_lines` output into export columns. Empty or missing fields are null."""
    fields_df = records.selectExpr(
        *passthrough_columns, f"{_SPLIT_FIELDS_EXPR} AS fields"
    )
    column_exprs = []
    for index, column in enumerate(StructType.fromDDL(schemas.ORDER_EXPORT_SCHEMA)):
        field = f"get(fields, {index})"
        unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
        expr = f"""CASE WHEN {field} IN ('', '""') THEN NULL
                        WHEN startswith({field}, '"') THEN {unquoted}
                        ELSE {field} END"""
        column_exprs.append(f"{expr} AS `{column.name}`")
    return fields_df.selectExpr(*passthrough_columns, *column_exprs)


def parse_orders(lines: DataFrame) -> DataFrame:
    """Parse the well-formed record lines into raw orders."""
    return rename_columns(split_fields(filter_record_lines(lines)))


def scan_uploads(spark: SparkSession, path: str, quarantine_dir: str) -> DataFrame:
    """The raw orders at `path`. Malformed lines are written to `quarantine`, with a warning."""
    if count := quarantine_malformed(spark, path, quarantine_dir):
        log.warning(
            "Malformed lines in %s: %d. They are set aside in %s.",
            path,
            count,
            quarantine_dir,
        )
    return parse_orders(read_lines(spark, path))


def audit_uploads(lines: DataFrame) -> DataFrame:
    """Count each file's numbered lines by parse outcome.

    A record is short if it has fewer than nine fields, and resent if it also appears in a file with
    a lower ID. Deriving resent counts from first-seen counts avoids a join back to the lines.
    """
    num_fields = len(schemas.HEADER_COLUMNS)
    skip_reasons = ("blank", "header", "bad_quote", "extra_field")
    file_stats = (
        lines.withColumn("outcome", F.expr(_OUTCOME_EXPR))
        .groupBy("file_id")
        .agg(
            F.expr("count(*) AS line_count"),
            *[
                F.expr(f"count_if(outcome = '{name}') AS {name}_lines")
                for name in skip_reasons
            ],
            F.expr("count_if(outcome = 'record') AS record_count"),
            F.expr(
                f"count_if(outcome = 'record' AND size({_SPLIT_FIELDS_EXPR}) < {num_fields}) AS short_records"
            ),
            F.expr(
                f"min(line_no) FILTER (WHERE outcome IN {skip_reasons[2:]}) AS first_bad_line"
            ),
        )
    )
    first_seen_counts = (
        with_row_key(
            rename_columns(split_fields(filter_record_lines(lines), "file_id"))
        )
        .groupBy(*ROW_KEY, "file_id")
        .count()
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("min(file_id) AS file_id"),
            F.expr("min_by(count, file_id) AS copies"),
        )
        .groupBy("file_id")
        .agg(F.expr("sum(copies) AS first_sent"))
    )
    return file_stats.join(first_seen_counts, "file_id", "left").selectExpr(
        "* EXCEPT (first_sent, first_bad_line)",
        "record_count - coalesce(first_sent, 0) AS resent_records",
        "first_bad_line",
    )


def parse_with_malformed_flag(lines: DataFrame) -> DataFrame:
    """Parse all non-blank, non-header lines. Field values are undefined where `is_malformed`."""
    flagged = lines.filter(_HAS_CONTENT).selectExpr(
        "*", f"NOT {_IS_WELL_FORMED} AS is_malformed"
    )
    return rename_columns(split_fields(flagged, *flagged.columns))


def preview(lines: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Parse only the first `num_rows` records of each `file_id`, ordered by `line_no`."""
    first_lines = top_k_per_group(
        filter_record_lines(lines), ["file_id"], [F.asc("line_no")], num_rows, "place"
    )
    return rename_columns(split_fields(first_lines, "file_id", "line_no"))


def write_export(orders: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write the nine order columns to `folder` as CSV files with a header row."""
    export_df = orders.select(*schemas.ORDER_COLUMNS).toDF(*schemas.HEADER_COLUMNS)
    writer = export_df.write.mode(mode).option(
        "maxRecordsPerFile", EXPORT_ROWS_PER_FILE
    )
    writer.csv(folder, emptyValue="", lineSep="\n", **_EXPORT_CSV_OPTIONS)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by `write_export` as raw orders."""
    return _parse_files(spark, path, lineSep="\n")


def read_multi_line(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline CSV files, normalizing line breaks within fields to line feeds.

    Each file is read by a single task, and one bad quote corrupts all later records. An unbalanced
    or misplaced quote, or a record without nine fields, therefore raises `DamagedExportError`.
    """
    quote_count = F.expr(
        """sum(length(value) - length(replace(value, '"', ''))) AS quotes"""
    )
    quotes_per_file = (
        spark.read.text(path).groupBy("_metadata.file_path").agg(quote_count)
    )
    if unbalanced := quotes_per_file.filter("quotes % 2 = 1").first():
        raise DamagedExportError(
            f"{unbalanced.file_path} has a quote without a partner"
        )
    try:
        return stage(_parse_files(spark, path, unescapedQuoteHandling="RAISE_ERROR"))
    except Py4JJavaError as exc:
        if not any(
            marker in str(exc) for marker in ("MALFORMED_", "TextParsingException")
        ):
            raise
        raise DamagedExportError(f"{path} holds a malformed record") from exc


def _parse_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    reader = spark.read.schema(schemas.ORDER_EXPORT_SCHEMA).options(
        **_EXPORT_CSV_OPTIONS, **options
    )
    return rename_columns(reader.csv(path, multiLine=True, mode="FAILFAST"))
