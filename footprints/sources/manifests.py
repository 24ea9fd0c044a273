"""Turn XML archive manifests into one row per listed file.

A manifest is ``<files>`` with ``<file name="..." source="...">`` elements holding
``size``, ``mtime``, ``md5`` and ``format`` children. ``from_xml`` parses each
document with a fixed schema, so every file element keeps its own size: a missing
size is NULL for that entry only and never shifts the sizes of later entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MANIFEST_SCHEMA = "file array<struct<_name: string, size: string>>"


def scan_manifests(manifests: DataFrame, xml_col: str = "xml") -> DataFrame:
    """``manifest_id, source, position, fname, fsize`` per file element.

    ``position`` is the 1-based order of the element in its document, ``fname`` the
    ``name`` attribute with entities decoded and ``fsize`` the trimmed text of the
    element's ``size`` child as whole bytes (NULL when missing or not a number).
    """
    parsed = manifests.select(
        "manifest_id",
        "source",
        F.from_xml(F.col(xml_col), _MANIFEST_SCHEMA, {"ignoreSurroundingSpaces": "true"}).alias("doc"),
    )
    entries = parsed.select("manifest_id", "source", F.posexplode("doc.file").alias("pos", "f"))
    size_text = F.trim(F.col("f.size"))
    return entries.select(
        "manifest_id",
        "source",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f._name").alias("fname"),
        F.when(size_text.rlike(r"^[0-9]+\z"), size_text.try_cast("bigint")).alias("fsize"),
    )
