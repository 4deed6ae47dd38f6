"""Idempotent publishing of per-batch results from additive partial counts.

Loads of stored documents and micro-batches of a stream may each hold only
part of a batch (a day, a second). Each unit of input writes its partial
counts into a folder of its own; the result of every batch it touched is then
recomputed from all partials of those batches. A retried or repeated unit
replaces its own folder, so nothing is counted twice, and no unit rewrites
what another one wrote.

Every folder is written even if it has no rows, so its table can always be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

UNIT = "_unit"


def unit_path(path: str, unit: str) -> str:
    return f"{path}/{UNIT}={unit}"


def write_unit(df: DataFrame, path: str, unit: str) -> None:
    """Store one unit's rows, in place of those of an earlier attempt at the same unit."""
    df.write.mode("overwrite").parquet(unit_path(path, unit))


def with_other_units(part: DataFrame, path: str, unit: str, batch: str = "batch_id") -> DataFrame:
    """One unit's partial rows, and those that all other units stored for the same batches.

    The range of the unit's batches prunes the stored files by their
    statistics; a semi-join then picks the exact batches.
    """
    low, high = part.agg(F.min(batch), F.max(batch)).first()
    schema = StructType([*part.schema.fields, StructField(UNIT, StringType())])
    stored = part.sparkSession.read.schema(schema).parquet(path).where(F.col(UNIT) != unit)
    near = stored.where(F.col(batch).isNull() | F.col(batch).between(F.lit(low), F.lit(high)))
    touched = part.select(F.col(batch).alias("_touched")).distinct()
    others = near.join(touched, F.col(batch).eqNullSafe(F.col("_touched")), "left_semi")
    return part.unionByName(others.drop(UNIT))
