"""Reading a catalog export: a headed CSV with quoted, multi-line fields.

Fields are quoted with ``"`` and inner quotes doubled, so the escape character is ``"``
too (Spark's default backslash escape would corrupt fields holding doubled quotes). An
empty field is a missing value; strings such as ``NA`` or ``null`` stay strings. A
multi-line CSV file cannot be split, so each file is one task: convert it to Parquet once
and let every job read the Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantus.sources.tables import _require, write_parquet

CATALOG_CSV_SCHEMA = "track_id bigint, artist string, song string, link string, text string"
#: Non-empty values that pandas reads as missing by default.
MISSING_MARKERS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def read_catalog_csv(
    spark: SparkSession, path: str, schema: str = CATALOG_CSV_SCHEMA, na_values: list[str] | None = None
) -> DataFrame:
    """Read a headed, quoted, multi-line catalog CSV by an explicit schema; fail if ``path`` is missing.

    Values keep their edge white space, ``\\r\\n`` inside fields, quotes and commas. The
    header is matched by name, so extra columns in the file are ignored. Strings equal to one
    of ``na_values`` become null; :data:`MISSING_MARKERS` gives what pandas would read.
    """
    _require(spark, path)
    columns = [part.split()[0] for part in schema.split(",")]
    catalog = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
        .select(*columns)
    )
    if not na_values:
        return catalog
    strings = {c for c, kind in catalog.dtypes if kind == "string"}
    return catalog.select(*(F.when(~F.col(c).isin(na_values), F.col(c)).alias(c) if c in strings else c for c in columns))


def ingest_catalog_csv(spark: SparkSession, path: str, out: str, schema: str = CATALOG_CSV_SCHEMA) -> DataFrame:
    """Load the catalog CSV at ``path`` and save it as a Parquet table at ``out``.

    A missing input fails before anything is written.
    """
    catalog = read_catalog_csv(spark, path, schema)
    return write_parquet(catalog, out)
