"""Headered CSV exchange of the daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.schema import DATE_COL, PANEL_COLUMNS, PANEL_TYPES
from shelfsight.sources.tables import parse_iso_date


def write_panel_csv(df: DataFrame, path: str, columns: tuple[str, ...] = PANEL_COLUMNS) -> None:
    """Write the panel as headered CSV part files, replacing what ``path`` held.

    A NULL becomes an empty field; there is no index column.  Each task writes
    its own part file with its own header line, so no single task sees the
    whole panel.
    """
    (df.select(*columns).write.mode("overwrite")
       .option("header", True).option("nullValue", "").csv(path))


def read_panel_csv(spark: SparkSession, path: str, date_col: str = DATE_COL,
                   date_as_text: bool = False, file_order: bool = False) -> DataFrame:
    """Read a headered panel CSV, binding columns by header name, never position.

    Known panel columns get their types (date as an ISO day); an empty field is
    NULL.  Other columns follow the panel columns, with types taken from all of
    their values, which costs one more pass over the file.  With ``file_order``
    all columns stay in the order of the file.  A file without the date column
    fails.  With ``date_as_text`` the date keeps its ISO text.
    """
    reader = spark.read.option("header", True)
    raw = reader.option("inferSchema", False).csv(path)
    if date_col not in raw.columns:
        raise ValueError(f"expected column '{date_col}' in {path}; found {raw.columns}")
    others = [c for c in raw.columns if c not in PANEL_TYPES]
    types = dict(PANEL_TYPES)
    if others:
        inferred = reader.option("inferSchema", True).csv(path).schema
        types |= {c: inferred[c].dataType for c in others}
    order = raw.columns if file_order else [c for c in PANEL_COLUMNS if c in raw.columns] + others
    return raw.select(*[(F.col(c) if date_as_text else parse_iso_date(raw, c)).alias(c) if c == date_col
                        else F.col(c).cast(types[c]).alias(c) for c in order])
