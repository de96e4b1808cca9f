"""Keep an operator's own column names apart from those of its input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHERS = "_others"


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator reads, and all others in one struct, where no name can clash with its own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in used]
    return docs.select(*used, F.struct(F.lit(None).cast("int").alias("_none"), *others).alias(OTHERS))


def bring_back(frame: DataFrame, columns: Sequence[str], *added: str) -> DataFrame:
    """The input's ``columns`` in their order, then what the operator ``added``.

    Of columns with one name, whatever its case, the added one stays.
    """
    held = frame.schema[OTHERS].dataType.names
    kept = [c for c in columns if c.lower() not in added]
    return frame.select(*[F.col(OTHERS)[c].alias(c) if c in held else F.col(f"`{c}`") for c in kept], *added)
