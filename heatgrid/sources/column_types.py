"""Types of the columns of uploaded files, found from all their values.

Every value is tested against each type, and a column has the narrowest type that
all its values fit. These tests combine like counts do, in any order, so one
aggregation over all files is enough, however large a file is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrid.session import stored
from heatgrid.sources.point_files import field_map, parse_uploads, to_date

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})\z"


def column_types(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """column_name, files, filled, missing, data_type: one row per header name of parsed uploads.

    A type is bigint, double, date or string; a column without values is string.
    """
    value = F.col("value")
    fits = {"bigint": value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull(),
            "double": value.rlike(DECIMAL_NUMBER), "date": value.rlike(DATE) & to_date(value).isNotNull()}
    seen = lines.select(F.explode(field_map(F.col("names"), F.col("values"))).alias("column_name", "value")).groupBy(
        "column_name").agg(F.count("value").alias("filled"), F.count(F.when(value.isNull(), 1)).alias("missing"),
                           *[F.every(F.when(value.isNotNull(), test)).alias(k) for k, test in fits.items()])
    kind = F.coalesce(*[F.when(F.col(k), F.lit(k)) for k in fits], F.lit("string"))
    names = headers.select(F.explode(F.array_distinct("names")).alias("column_name")).groupBy("column_name").agg(
        F.count("*").alias("files"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return names.join(seen, "column_name", "left").select("column_name", "files", count("filled"), count("missing"),
                                                          kind.alias("data_type"))


def typed_lines(lines: DataFrame, types: dict[str, str]) -> DataFrame:
    """file_name, line_no and a column of its type for every header name.

    Of names that differ only in case, or equal one of the first two columns,
    later ones get a number; a nameless column is called ``unnamed``.
    """
    taken = {"file_name", "line_no"}
    fields = field_map(F.col("names"), F.col("values"))

    def typed(name: str, kind: str) -> Column:
        text = F.try_element_at("fields", F.lit(name))
        label, number = name or "unnamed", 1
        while label.lower() in taken:
            number += 1
            label = f"{name or 'unnamed'}_{number}"
        taken.add(label.lower())
        return {"string": text, "date": to_date(text)}.get(kind, text.try_cast(kind)).alias(label)

    return lines.select("file_name", "line_no", fields.alias("fields")).select(
        "file_name", "line_no", *[typed(name, kind) for name, kind in sorted(types.items())])


def infer_point_types(point_files: DataFrame, table_path: str) -> DataFrame:
    """The types of all columns; the data lines of all files are written to ``table_path`` as one table of these types.

    The names and types, which make up that table's schema, reach the driver.
    """
    parsed = parse_uploads(point_files)
    lines = stored(parsed.lines, "upload-lines")
    types = stored(column_types(lines, parsed.headers), "column-types")
    typed_lines(lines, {r["column_name"]: r["data_type"] for r in types.collect()}).write.parquet(table_path)
    return types
