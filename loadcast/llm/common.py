"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.session import checkpoint_root


def text_key() -> Column:
    """64-bit hash of the text; with the id it names a row even where ids are null or repeated."""
    return F.xxhash64("text")


def packed(docs: DataFrame) -> Column:
    """The whole row as one struct, which keeps its columns apart from those an operator adds."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_doc")


def stored(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared storage, and read from there.

    Give ``group_rows`` where rows hold long arrays. Readers unpack up to 4,096 rows of a row group at once, so no row
    group then gets more than this number.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}/{name}.parquet"
    layout = {} if group_rows is None else {"parquet.block.row.count.limit": group_rows, "compression": "zstd"}
    df.write.options(**layout).parquet(path)
    return spark.read.parquet(path)
