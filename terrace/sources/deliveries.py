"""Parse incoming CSV files using each file's own header.

Line 1 of a file is its header and every later non-blank line is a data row. Fields are
comma-separated and may be double-quoted with backslash escapes. Empty and missing fields
are null, extra fields are ignored, and multiline records are not supported.

Lines are parsed in the partition that reads them. Only the headers, one row per file, are
broadcast, so a file of any size is processed with one task per input split.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    nullif,
    posexplode,
    sort_array,
    trim,
    when,
)

from terrace.functions import parsing
from terrace.functions.comparison import matching_labels
from terrace.functions.literals import create_literal_df
from terrace.functions.names import quoted
from terrace.operators.skew import broadcast_or_skew_join
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.numbering import FILE_PATH, number_rows, with_file_metadata

LINE_COLUMNS = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}

# True for a header report row whose header contains exactly the expected columns.
HEADER_MATCHES = "size(missing) = 0 AND size(unexpected) = 0"

# Lists the columns in a row whose values could not be parsed as their declared type.
LOST_VALUES = "lost_values"

# Broadcast size of one file's column layout in bytes, excluding four bytes per column.
_LAYOUT_BYTES = 64


@dataclass(frozen=True)
class Deliveries:
    """CSV files as numbered lines: ``LINE_COLUMNS`` and, if known, each file's path."""

    lines: DataFrame
    file_count: int | None = None

    @classmethod
    def of_files(cls, source: str, scratch: ScratchDirectory) -> Self:
        """Read the files at a path, numbered in name order. An empty file yields one blank line."""
        text_df = scratch.spark.read.text(source)
        paths = [
            {FILE_PATH: path.replace(":///", ":/", 1)} for path in text_df.inputFiles()
        ]
        files_df = create_literal_df(scratch.spark, paths, {FILE_PATH: "string"})
        lines_df = number_rows(
            with_file_metadata(text_df), scratch, files_df
        ).selectExpr(
            "file_id", "line_no", "coalesce(value, '') AS line_text", FILE_PATH
        )
        return cls(lines_df, len(paths))

    @classmethod
    def of_text(
        cls, text_df: DataFrame, scratch: ScratchDirectory, file_id_offset: int = 0
    ) -> Self:
        """Wrap a text scan with ``with_file_metadata`` applied, numbering files in name order."""
        return cls(
            number_rows(text_df, scratch).selectExpr(
                f"file_id + {file_id_offset} AS file_id",
                "line_no",
                "value AS line_text",
                FILE_PATH,
            )
        )

    def counted(self, file_count: int) -> Self:
        """Return a copy with ``file_count`` set, avoiding a scan to count the files."""
        return replace(self, file_count=file_count)

    @cached_property
    def _fields(self) -> Column:
        return parsing.split_fields(col("line_text"))

    def _headers(self) -> DataFrame:
        """Return ``file_id`` and the ``header`` array for each file with a non-blank first line."""
        header_lines_df = self.lines.where("line_no = 1 AND trim(line_text) != ''")
        return header_lines_df.select("file_id", self._fields.alias("header"))

    def _row_lines(self) -> DataFrame:
        return self.lines.where("line_no > 1 AND trim(line_text) != ''").select(
            *LINE_COLUMNS
        )

    def header_report(self, column_names: Collection[str]) -> DataFrame:
        """Return one row per file with its ``header`` and ``missing`` and ``unexpected`` columns.

        A duplicate column name counts as unexpected after its first occurrence.
        """
        path_expr = (
            FILE_PATH
            if FILE_PATH in self.lines.columns
            else f"string(NULL) AS {FILE_PATH}"
        )
        header = when(trim("line_text") != "", self._fields).otherwise(array())
        return (
            self.lines.groupBy("file_id", expr(path_expr))
            .agg(
                expr(
                    "get(collect_list(if(line_no = 1, line_text, NULL)), 0) AS line_text"
                )
            )
            .withColumns({"header": header, "_names": lit(list(column_names))})
            .selectExpr(
                "* EXCEPT (line_text, _names)",
                "array_except(_names, header) AS missing",
                """filter(header, (name, index) ->
                    NOT array_contains(_names, name) OR array_position(header, name) <= index
                ) AS unexpected""",
            )
        )

    def _text_rows(
        self, column_names: Collection[str], files_df: DataFrame | None
    ) -> DataFrame:
        """Split each row of the given files into named string columns, with ``_field_count``."""
        if files_df is None:
            files_df = self._headers().where(
                sort_array("header") == lit(sorted(column_names))
            )
        layouts_df = files_df.withColumn("_names", lit(list(column_names))).selectExpr(
            "file_id",
            "transform(_names, name -> int(array_position(header, name)) - 1) AS _places",
        )
        file_count = self.file_count or self.lines.where("line_no = 1").count()
        size_bytes = file_count * (_LAYOUT_BYTES + 4 * len(column_names))
        joined_df = broadcast_or_skew_join(
            self._row_lines(), layouts_df, ["file_id"], "inner", size=size_bytes
        )
        field_exprs = (
            f"nullif(get(_fields, _places[{index}]), '') AS {quoted(name)}"
            for index, name in enumerate(column_names)
        )
        split_df = joined_df.withColumn("_fields", self._fields)
        return split_df.selectExpr(
            *LINE_COLUMNS, "size(_fields) AS _field_count", *field_exprs
        )

    def rows(
        self, schema: Mapping[str, str], files_df: DataFrame | None = None
    ) -> DataFrame:
        """Parse rows using ``schema``, keeping ``file_id`` and ``line_no``.

        Strings are left unchanged. Values that fail strict type parsing are null, as are
        columns missing from the file.

        Args:
            files_df: The files to load, as rows of a ``header_report``. Defaults to the files
                whose header matches the schema.
        """
        return _parse_rows(self._text_rows(schema, files_df), schema)

    def rows_with_losses(self, schema: Mapping[str, str]) -> DataFrame:
        """Parse files with a matching header, listing unparseable columns in ``lost_values``."""
        invalid_columns = matching_labels(_mistyped(schema)).cast("array<string>")
        return _parse_rows(
            self._text_rows(schema, None).withColumn(LOST_VALUES, invalid_columns),
            schema,
        )

    def line_faults(self, schema: Mapping[str, str]) -> DataFrame:
        """Return one row per field count or type error in each loadable line, with its raw text."""
        error_conditions = {
            "too_few_fields": col("_field_count") < len(schema),
            "too_many_fields": col("_field_count") > len(schema),
            **{
                f"bad_{name}": is_mismatch
                for name, is_mismatch in _mistyped(schema).items()
            },
        }
        return self._text_rows(schema, None).select(
            "file_id",
            "line_no",
            explode(matching_labels(error_conditions)).alias("fault"),
            "line_text",
        )

    def conformity(self, schema: Mapping[str, str]) -> DataFrame:
        """Extend ``header_report`` with type validation for files whose header matches.

        Adds ``mistyped`` (the columns with an unparseable value; null if the header does not
        match), ``accepted`` and the ``row_count`` of files with a matching header.
        """
        mismatch_flags = {
            name: bool_or(is_mismatch)
            for name, is_mismatch in _mistyped(schema).items()
        }
        file_stats_df = (
            self._text_rows(schema, None)
            .groupBy("file_id")
            .agg(
                count("*").alias("_rows"),
                matching_labels(mismatch_flags).alias("_mistyped"),
            )
        )
        return (
            self.header_report(schema)
            .join(file_stats_df, "file_id", "left")
            .selectExpr(
                "* EXCEPT (_rows, _mistyped)",
                "coalesce(_rows, 0) AS row_count",
                f"if({HEADER_MATCHES}, coalesce(_mistyped, array()), NULL) AS mistyped",
            )
            .selectExpr("*", "array_size(mistyped) <=> 0 AS accepted")
        )

    def inferred_schemas(self) -> DataFrame:
        """Return the inferred type and null count for each header column of each file.

        Values are aggregated by field position, which avoids joining every line to its header.
        """
        field_stats_df = (
            self._row_lines()
            .select("file_id", posexplode(self._fields).alias("place", "field"))
            .withColumn("field", nullif("field", lit("")))
            .withColumn("kind", parsing.infer_type_index(col("field")))
            .groupBy("file_id", "place")
            .agg(
                expr("count(*) AS present"),
                expr("count(kind) AS filled"),
                expr("if(min(kind) = max(kind), max(kind), NULL) AS only_kind"),
            )
        )
        # For a plain explode, Spark would add a filter that splits every line of the scan.
        header_fields_df = self._headers().selectExpr(
            "file_id", "posexplode_outer(header) AS (place, name)"
        )
        # Every row has a first field, so the highest count across positions is the file's row count.
        row_count_expr = "coalesce(max(present) OVER (PARTITION BY file_id), 0)"
        return header_fields_df.join(
            field_stats_df, ["file_id", "place"], "left"
        ).selectExpr(
            "file_id",
            "place + 1 AS column_position",
            "nullif(name, '') AS column_name",
            f"coalesce(get(array{parsing.INFERRED_TYPES}, only_kind), 'string') AS inferred_type",
            f"{row_count_expr} AS row_count",
            f"{row_count_expr} - coalesce(filled, 0) AS null_count",
        )

    def preview(self, limit: int) -> DataFrame:
        """Return the first ``limit`` rows scanned, with ``values`` labelled by column name."""
        sample_df = (
            broadcast(self._row_lines().limit(limit))
            .join(self._headers(), "file_id")
            .withColumn("_fields", self._fields)
        )
        values_expr = (
            "zip_with(header, _fields, (name, field) -> concat_ws('=', name, field))"
        )
        return sample_df.selectExpr("file_id", "line_no", f"{values_expr} AS values")


def _non_string_columns(schema: Mapping[str, str]) -> dict[str, str]:
    return {name: sql_type for name, sql_type in schema.items() if sql_type != "string"}


def _parse_rows(raw_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    parsed_columns = {
        name: parsing.parse_strict(col(name), sql_type)
        for name, sql_type in _non_string_columns(schema).items()
    }
    return raw_df.withColumns(parsed_columns).drop("line_text", "_field_count")


def _mistyped(schema: Mapping[str, str]) -> dict[str, Column]:
    return {
        name: parsing.is_type_mismatch(col(name), sql_type)
        for name, sql_type in _non_string_columns(schema).items()
    }
