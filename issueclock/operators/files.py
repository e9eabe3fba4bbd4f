"""Parse landed files, reject malformed ones and reconcile them against the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    is_valid_utf8,
    isnotnull,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from issueclock.functions.paths import extract_partition_value, is_landed_json
from issueclock.functions.strict_json import exceeds_parser_limits, parse_strict
from issueclock.functions.text import is_blank, is_in_brackets
from issueclock.operators.costly import with_column_once
from issueclock.operators.messages import MESSAGE_TYPE, to_issue_rows

INVALID_UTF8_REASON = "not UTF-8 text"

_INITIAL_OFFSETS = ("0 AS lines_before", "0 AS messages_before")


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's path, partition values, size and modification time."""
    partition_cols = [
        extract_partition_value(name).alias(name) for name in ("month", "day", "hour")
    ]
    return files.select("path", *partition_cols, "size_bytes", "modified_at")


def unprocessed_files(files: DataFrame, ledger_paths: DataFrame) -> DataFrame:
    return files.join(ledger_paths.distinct(), "path", "left_anti")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into ``messages``, or one row with its rejection ``reason`` and ``content``.

    Content enclosed in brackets is parsed as a JSON array of messages; otherwise each non-blank
    line is one message. A single malformed record rejects the whole file. Unsplit files are
    validated row by row, without a shuffle. A file read in chunks yields one row per chunk if all
    chunks are valid, and otherwise a single rejection row without content.
    """
    if "is_piece" not in files.columns:
        return _parse_and_validate(
            files.selectExpr(
                "path", "content", "STRING(NULL) AS problem", *_INITIAL_OFFSETS
            )
        )
    whole_files = _parse_and_validate(
        files.filter("NOT is_piece").selectExpr(
            "path", "content", "problem", *_INITIAL_OFFSETS
        )
    )
    chunks = _parse_and_validate(
        files.filter("is_piece").repartition("path", "lines_before"), may_be_array=False
    )
    rejected = (
        chunks.filter("reason IS NOT NULL")
        .groupBy("path", "framing")
        .agg(
            expr("INT(sum(bad_lines)) AS bad_lines"),
            expr("min(first_bad_line) AS first_bad_line"),
            expr("min_by(reason, coalesce(first_bad_line, 0)) AS reason"),
        )
    )
    valid_chunks = chunks.join(rejected, "path", "left_anti")
    return whole_files.union(valid_chunks).unionByName(
        rejected, allowMissingColumns=True
    )


def _parse_and_validate(files: DataFrame, may_be_array: bool = True) -> DataFrame:
    framing = when(lit(may_be_array) & is_in_brackets("content"), "array").otherwise(
        "lines"
    )
    records = when(col("framing") == "array", _parse_array_records()).otherwise(
        _parse_line_records()
    )
    line_label = concat(lit("line "), "first_bad_line")
    reason = (
        when(isnotnull("problem"), col("problem"))
        .when(~is_valid_utf8("content"), INVALID_UTF8_REASON)
        .when(size("failures") == 0, None)
        .when(
            exceeds_parser_limits("content"),
            "too deeply nested or too long a number to parse",
        )
        .when(col("framing") == "array", "not one JSON array of messages")
        .otherwise(concat(line_label, lit(" is not one JSON message")))
    )
    return (
        with_column_once(files.withColumn("framing", framing), "records", records)
        .selectExpr(
            "*", "filter(records, record -> record.message IS NULL).line AS failures"
        )
        .selectExpr("*", "lines_before + get(failures, 0) AS first_bad_line")
        .withColumn("reason", reason)
        .selectExpr(
            "path",
            "framing",
            "messages_before",
            "IF(reason IS NULL, records.message, NULL) AS messages",
            "IF(framing = 'lines', array_size(failures), NULL) AS bad_lines",
            "first_bad_line",
            "reason",
            "IF(reason IS NULL, NULL, make_valid_utf8(content)) AS content",
        )
    )


def _parse_array_records() -> Column:
    """Parse a JSON array file into records. An unparseable file counts as a single failure."""
    messages = coalesce(
        parse_strict("content", f"array<{MESSAGE_TYPE}>"), expr("array(NULL)")
    )
    return transform(messages, lambda message: _record(lit(None).cast("int"), message))


def _parse_line_records() -> Column:
    def parse_line(line: Column, index: Column) -> Column:
        return when(
            ~is_blank(line), _record(index + 1, parse_strict(line, MESSAGE_TYPE))
        )

    return array_compact(transform(split("content", "\n"), parse_line))


def _record(line_no: Column, message: Column) -> Column:
    return struct(line_no.alias("line"), message.alias("message"))


def extract_messages(parsed: DataFrame) -> DataFrame:
    """Explode accepted files into one row per message, numbered within each file."""
    # A non-outer explode would add a filter on the array and evaluate it a second time.
    return (
        parsed.selectExpr("*", "posexplode_outer(messages) AS (index, message)")
        .filter("index IS NOT NULL")
        .selectExpr(
            "path", "messages_before + index + 1 AS message_no", "framing", "message.*"
        )
    )


def extract_issues(parsed: DataFrame) -> DataFrame:
    """Return issues table rows from accepted files, each with its source ``path``."""
    return to_issue_rows(extract_messages(parsed), "path").drop("issue_no")


def rejected_files(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").drop("messages", "messages_before")


def numbered_lines(files: DataFrame) -> DataFrame:
    """Return non-blank lines with ``path``, ``line_no``, ``content`` and, if valid, ``message``."""
    lines = files.selectExpr(
        "path", r"posexplode(split(content, '\n')) AS (index, content)"
    )
    numbered = lines.filter(~is_blank("content")).selectExpr(
        "path", "index + 1 AS line_no", "content"
    )
    return with_column_once(numbered, "message", parse_strict("content", MESSAGE_TYPE))


def reconcile(
    all_files: DataFrame, parsed: DataFrame, ledger_paths: DataFrame, prefix: str
) -> DataFrame:
    """Return the ``status`` and ``issue_count`` of every path in the landing zone or the ledger.

    ``parsed`` holds the JSON files under the prefix. Files with status 'lost' need investigation:
    they are recorded as processed but cannot be parsed.
    """
    issue_count = "aggregate(messages, 0L, (n, m) -> n + coalesce(array_size(m.closed_issues), 0))"
    in_scope = parsed.groupBy("path").agg(
        lit(True).alias("in_scope"), expr(f"sum({issue_count}) AS issue_count")
    )
    out_of_scope = all_files.filter(~is_landed_json(prefix)).selectExpr(
        "path", "false AS in_scope"
    )
    recorded = ledger_paths.distinct().selectExpr("path", "true AS recorded")
    return (
        in_scope.unionByName(out_of_scope, allowMissingColumns=True)
        .join(recorded, "path", "full")
        .selectExpr(
            "path",
            """CASE WHEN in_scope IS NULL THEN 'file_missing'
                    WHEN NOT in_scope THEN 'out_of_scope'
                    WHEN recorded THEN IF(issue_count IS NULL, 'lost', 'loaded')
                    ELSE IF(issue_count IS NULL, 'pending_bad', 'pending') END AS status""",
            "issue_count",
        )
    )
