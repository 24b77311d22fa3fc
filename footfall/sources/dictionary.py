"""Read and write the word-to-stress dictionary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from footfall.operators.dictionary import GUESSED, STORED, is_guess
from footfall.sources.formats import list_names, read_rows, write_rows

# Legacy dictionaries name the word column dictWord and have no origin or batch_id column.
FILE_SCHEMA = (
    "word STRING, dictWord STRING, stress STRING, origin STRING, batch_id STRING"
)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dictionary as the nullable string columns ``word, stress, origin, batch_id``."""
    return read_rows(
        spark, path, FILE_SCHEMA, options={"recursiveFileLookup": "true"}
    ).select(
        coalesce("word", "dictWord").alias("word"),
        "stress",
        coalesce("origin", lit(STORED)).alias("origin"),
        "batch_id",
    )


@dataclass(frozen=True)
class DictionaryTable:
    """A dictionary table that jobs append to.

    Supplied and guessed rows are stored in separate partitions, so correcting the supplied entries
    never rewrites the guessed partition, which grows with the corpus.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all rows currently in the table."""
        return read_dictionary(self.spark, self.path)

    def guesses(self) -> DataFrame:
        """Return the guessed rows: ``word, stress`` and the ``batch_id`` that first needed the word."""
        return self.read().filter(col("origin") == GUESSED).drop("origin")

    def append(self, df: DataFrame) -> None:
        """Append rows with at least ``word`` and ``stress`` columns, leaving existing rows unchanged."""
        self._write(df, "append")

    def replace_supplied(self, df: DataFrame) -> None:
        """Overwrite the supplied entries with ``df``, preserving the guessed entries."""
        if any(
            not name.startswith("part=") for name in list_names(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} holds files from another tool; compact it to a new location first"
            )
        self._write(df.select("word", "stress"), "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        output_df = df.withColumn("part", when(is_guess(df), GUESSED).otherwise(STORED))
        write_rows(
            output_df,
            self.path,
            "parquet",
            mode,
            ["part"],
            {"partitionOverwriteMode": "dynamic"},
        )
