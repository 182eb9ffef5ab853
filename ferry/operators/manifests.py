"""Manifests: the files that list which source tables a sync copies.

A manifest holds one table name per line.  Lines are split at ``\\n``; a final
``\\n`` ends the last line rather than starting an empty one, and a last line
without ``\\n`` still counts.  Each line loses one trailing ``\\r`` and its
surrounding spaces and tabs.  Blank lines and later repeats of a name are
dropped; names keep their case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.names import SOURCE_PREFIX, TARGET_PREFIX, target_name


def read_manifest_files(spark, paths) -> DataFrame:
    """Manifest files as ``manifest, path, content``; the manifest is the file name without extension.

    Each file is read whole (``wholetext``), so line endings, blanks and a
    missing final newline reach ``manifest_lines`` exactly as written.
    """
    df = spark.read.text(paths, wholetext=True)
    path = F.input_file_name()
    return df.select(
        F.regexp_extract(path, r"([^/]+?)(\.[^./]*)?$", 1).alias("manifest"),
        path.alias("path"),
        F.col("value").alias("content"),
    )


def manifest_lines(manifests: DataFrame) -> DataFrame:
    """Every line of every manifest: ``manifest, line_no, name, kept, reason``.

    ``manifests`` has ``manifest`` and ``content`` (the whole file).  ``reason``
    is ``blank`` or ``repeat`` for dropped lines and NULL for kept ones.
    """
    pieces = manifests.select(
        "manifest",
        F.posexplode(F.split(F.col("content"), "\n", -1)).alias("pos", "raw"),
        F.size(F.split(F.col("content"), "\n", -1)).alias("pieces"),
        F.col("content").endswith("\n").alias("ends_nl"),
    )
    # The empty piece after a final newline is no line.
    lines = pieces.where(~(F.col("ends_nl") & (F.col("pos") == F.col("pieces") - 1)))
    name = F.regexp_replace(F.regexp_replace("raw", "\r\\z", ""), "^[ \t]+|[ \t]+\\z", "")
    lines = lines.select(
        "manifest", (F.col("pos") + 1).cast("int").alias("line_no"), name.alias("name")
    )
    first = F.min("line_no").over(Window.partitionBy("manifest", "name"))
    return lines.select(
        "manifest",
        "line_no",
        "name",
        F.when(F.col("name") == "", F.lit("blank"))
        .when(F.col("line_no") > first, F.lit("repeat"))
        .alias("reason"),
    ).select(
        "manifest", "line_no", "name", F.col("reason").isNull().alias("kept"), "reason"
    )


def manifest_names(manifests: DataFrame) -> DataFrame:
    """Kept names per manifest: ``manifest, position, source_table`` in file order."""
    kept = manifest_lines(manifests).where("kept")
    pos = F.row_number().over(Window.partitionBy("manifest").orderBy("line_no"))
    return kept.select("manifest", pos.cast("int").alias("position"), F.col("name").alias("source_table"))


def map_target_names(
    tables: DataFrame,
    name_col: str = "source_table",
    source_prefix: str = SOURCE_PREFIX,
    target_prefix: str = TARGET_PREFIX,
) -> DataFrame:
    """Add ``target_table``: the literal source prefix swapped for the target prefix."""
    return tables.withColumn("target_table", target_name(name_col, source_prefix, target_prefix))


def validate_manifest(manifests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Kept manifest names with ``source_exists`` and ``target_table``.

    ``catalog`` lists the source's tables in ``source_table``; a name exists only
    if it equals a listed name exactly.  The catalog is joined, not broadcast by
    hand: adaptive execution broadcasts it when its measured size allows.
    """
    names = manifest_names(manifests)
    listed = catalog.select(F.col("source_table").alias("_listed")).distinct()
    joined = names.join(listed, names["source_table"] == listed["_listed"], "left")
    return map_target_names(
        joined.select(
            "manifest", "position", "source_table", F.col("_listed").isNotNull().alias("source_exists")
        )
    )


def target_collisions(manifests: DataFrame) -> DataFrame:
    """Kept names whose target equals another kept name's target in the same manifest."""
    named = map_target_names(manifest_names(manifests))
    w = Window.partitionBy("manifest", "target_table")
    return (
        named.withColumn("_sources", F.count(F.lit(1)).over(w))
        .where("_sources > 1")
        .select("manifest", "source_table", "target_table")
    )


def unmanaged_tables(catalog: DataFrame, manifests: DataFrame) -> DataFrame:
    """Base tables of the source that no manifest names (views left out)."""
    requested = manifest_lines(manifests).where("name <> ''").select(F.col("name").alias("source_table"))
    base = catalog.where(F.col("table_type") == "BASE TABLE").select("source_table").distinct()
    return map_target_names(base.join(requested.distinct(), "source_table", "left_anti"))
