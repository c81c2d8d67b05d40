"""Helpers for the `preview` column, which holds either inline bytes or a small reference to them.

Both representations are null for files without a preview. Operators that only null-check or pass through the column
therefore accept either one, and move no preview bytes when given references.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, sha2, struct, when
from pyspark.sql.types import StructType

from pixledger.schemas import PREVIEW_REFERENCE


def has_inline_previews(df: DataFrame) -> bool:
    """Return whether the `preview` column holds inline bytes rather than references."""
    return not isinstance(df.schema["preview"].dataType, StructType)


def preview_bytes(df: DataFrame) -> Column:
    """Return the preview size in bytes, for either representation."""
    return length("preview") if has_inline_previews(df) else col("preview.bytes")


def preview_id() -> Column:
    """Return the preview's SHA-256 hash, which is its key in the preview store."""
    return sha2("preview", 256)


def preview_store_reference() -> Column:
    """Build a reference to the row's preview bytes in the preview store."""
    return _build_reference(None, preview_id())


def source_table_reference(table_name: str) -> Column:
    """Build a reference to the row's preview bytes stored inline in the original source table."""
    return _build_reference(table_name, col("abs_filename"))


def _build_reference(source: str | None, key: Column) -> Column:
    reference = struct(lit(source), key, length("preview")).cast(PREVIEW_REFERENCE)
    return when(col("preview").isNotNull(), reference)
