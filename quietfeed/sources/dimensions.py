"""Lookup tables: territory names (a TSV file) and department names (one JSON
object mapping codes to names)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Headers of the territory file, by the column they become.
TERRITORY_HEADERS = {"code_commune": "code commune", "nom_commune": "nom commune"}
#: Every value is quoted, with quotes doubled, so tabs, line breaks and outer blanks are kept.
_TSV = {"sep": "\t", "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_territories_tsv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a tab-separated territory file with a header.

    Every column stays text as stored, so codes keep leading zeros; empty text is null.
    """
    rows = spark.read.options(**_TSV, multiLine=True, inferSchema=False).csv(path)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def read_territory_names(spark: SparkSession, path: str) -> DataFrame:
    """Codes and names of the territory file under the column names that the report joins on."""
    rows = read_territories_tsv(spark, path)
    return rows.select(*[F.col(f"`{header}`").alias(name) for name, header in TERRITORY_HEADERS.items()])


def write_territories_tsv(territories: DataFrame, path: str) -> None:
    """Write a territory table as tab-separated text with the headers of the territory file."""
    territories.withColumnsRenamed(TERRITORY_HEADERS).write.mode("overwrite").options(**_TSV, quoteAll=True).csv(path)


def read_departments_json(spark: SparkSession, path: str) -> DataFrame:
    """One JSON object ``{code: name}`` as rows ``(dept_code, dept_name)``."""
    text = spark.read.option("wholetext", True).text(path)
    entries = text.select(F.explode(F.from_json("value", "map<string,string>")).alias("dept_code", "dept_name"))
    return entries


def write_departments_json(departments: DataFrame, path: str) -> None:
    """Write a code-to-name table as a single JSON object file.

    A lookup object is one document, so its entries meet in one task.
    """
    obj = departments.agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("dept_code", "dept_name")))).alias("value")
    )
    obj.coalesce(1).write.mode("overwrite").text(path)
