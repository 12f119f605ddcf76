"""Column helpers of the text operators: Arrow functions over text, key samples."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.session import new_output_dir
from forkcast.sources.derived import small_batches

_SAMPLE_STEPS = 1 << 40
ROWS_AT_ONCE = 256  # texts of a batch that a worker holds as Python strings


def text_function(compute: Callable[[list[str]], list], fields: list[tuple[str, str, pa.DataType]]):
    """A Spark function of one text column that returns a struct.

    ``compute`` takes a list of texts (null reads as the empty text) and gives
    one array per field; ``fields`` are (name, Spark type, Arrow type). Only
    the text column travels to Python.
    """
    kind = "struct<" + ",".join(f"{name}:{spark_type}" for name, spark_type, _ in fields) + ">"

    def part(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        arrays = [a if isinstance(a, pa.Array) else pa.array(a, t)
                  for a, (_, _, t) in zip(compute(texts), fields, strict=True)]
        return pa.StructArray.from_arrays(arrays, names=[name for name, _, _ in fields])

    def run(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([part(column.slice(i, ROWS_AT_ONCE)) for i in range(0, max(len(column), 1), ROWS_AT_ONCE)])

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, kind)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a new shared folder and read from there.

    Cuts the lineage as a checkpoint does. But a checkpoint inherits the
    constraints the optimizer derived for its plan, and over the passes of a loop
    these grow until planning takes longer than the work. A stored table has
    none, and its true size lets Spark broadcast it where it is small. Python
    functions get few rows at a time, as texts fill an executor's memory otherwise.
    """
    path = new_output_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_fields(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields ``names`` of a struct column; a column of ``df``
    that has one of these names is replaced."""
    kept = [c for c in df.columns if c.lower() not in {n.lower() for n in names}]
    held = "_".join(["_result", *kept]).lower()  # longer than, so unlike, every column
    joined = df.select(*[F.col(f"`{c}`") for c in kept], result.alias(held))
    return joined.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"`{held}`.{n}") for n in names])


def keyed_sample(df: DataFrame, key: str, share: Column | float, seed: int = 0) -> DataFrame:
    """Rows whose seeded key hash falls below ``share``: the same rows in every
    run, however the table is partitioned."""
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_SAMPLE_STEPS)) / F.lit(float(_SAMPLE_STEPS))
    return df.where(draw < share)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key as text, modulo ``folds``, is ``fold`` (a null key: false)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
