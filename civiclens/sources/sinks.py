"""Named outputs: catalog tables that a rerun replaces, and files for other tools.

Everything lies in the folder ``civiclens`` of the session's warehouse, under its own name:
``<name>`` for a table, ``<name>.csv``, ``<name>.json`` and ``<name>.txt`` for files. A later session
without a lasting catalog can read a table by that folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.session import is_materialized, materialize
from civiclens.sources.tables import Tables


def output_path(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/civiclens/{name}"


def publish(tables: Tables, name: str, result: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table ``name`` by ``result`` and return its rows.

    The result is computed in full before the old table is touched, so a failed run leaves that as it
    was. The rows returned come from the run's own copy and don't change when another run replaces the
    table. Later steps over the same ``tables`` use that copy too.
    """
    stored = result if is_materialized(result) else materialize(result, name)
    (stored.write.mode("overwrite").option("path", output_path(stored.sparkSession, name))
     .partitionBy(*partition_by).saveAsTable(name))
    return tables.keep(name, stored)


def write_json_lines(df: DataFrame, name: str, folders: Sequence[str] = ()) -> None:
    """One JSON object per line in UTF-8, nulls included; a folder for each value of ``folders``."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false").partitionBy(*folders)
     .json(output_path(df.sparkSession, f"{name}.json")))


def write_csv(df: DataFrame, name: str, folders: Sequence[str] = ()) -> None:
    """CSV with a header; quotes in fields are doubled, as most tools expect."""
    (df.write.mode("overwrite").option("header", "true").option("escape", '"').partitionBy(*folders)
     .csv(output_path(df.sparkSession, f"{name}.csv")))


def write_text_report(lines: DataFrame, name: str, order: str = "line_no", text: str = "line") -> None:
    """A report of numbered lines as one text file.

    One task writes it, so that the file keeps their order: for a few lines per city, scope and topic.
    """
    (lines.repartition(1).sortWithinPartitions(order).select(F.col(text).alias("value"))
     .write.mode("overwrite").text(output_path(lines.sparkSession, f"{name}.txt")))
