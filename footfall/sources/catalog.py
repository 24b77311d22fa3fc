"""Register stored tables in the Spark catalog for SQL queries and dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from footfall.sources.formats import qualify_path, read_rows, reader_options

SELF_DESCRIBING_FORMATS = ("parquet", "orc")


def publish(
    spark: SparkSession,
    name: str,
    path: str,
    format: str = "parquet",
    permanent: bool = False,
    text_partitions: Sequence[str] = (),
) -> None:
    """Create or replace a view over the files at ``path``, using their embedded schema.

    The view lists the files on every query, so batches written later appear without a crawl or
    a refresh. A permanent view is persisted in the session's catalog for other users.
    ``text_partitions`` are partition columns to cast to string, even if their values look numeric.
    """
    if format.lower() not in SELF_DESCRIBING_FORMATS:
        raise ValueError(
            f"{format} files do not carry their schema; declare it with publish_declared"
        )
    view_type = "VIEW" if permanent else "TEMPORARY VIEW"
    string_cols = list(map(_quote_identifier, text_partitions))
    select_list = (
        f"* EXCEPT ({', '.join(string_cols)})"
        + "".join(f", string({col}) AS {col}" for col in string_cols)
        if string_cols
        else "*"
    )
    spark.sql(
        f"CREATE OR REPLACE {view_type} {_quote_qualified_name(name)} AS SELECT {select_list} FROM {format}.{_quote_identifier(path)}"
    )


def register_with_schema(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    format: str,
    options: Mapping[str, str] | None = None,
    permanent: bool = False,
) -> None:
    """Register files that need an explicit schema, such as CSV and JSON, as a temporary view or table.

    Spark caches the file listing per session, so register again after writing. With ``permanent``, this creates
    an external table. If the name already refers to another location, it raises ValueError instead of dropping it.
    """
    name = _quote_qualified_name(name)
    if not permanent:
        read_rows(spark, path, schema, format, options).select(
            schema.names
        ).createOrReplaceTempView(name)
    elif not spark.catalog.tableExists(name):
        spark.catalog.createTable(
            name, path, format, schema, **reader_options(format, options)
        )
    else:
        table_metadata = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if qualify_path(spark, table_metadata.get("Location", "/")) != qualify_path(
            spark, path
        ):
            raise ValueError(f"{name} already names something other than {path}")
        spark.catalog.refreshTable(name)


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
