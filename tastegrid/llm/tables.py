"""Corpus table schemas and readers, tokenizer file loading, and document join keys."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators.lookups import look_up
from tastegrid.runtime.limits import is_plain_scan
from tastegrid.runtime.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

_MAX_ID = 2**63 - 1
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet`` with its declared schema.

    Also sets the session's Arrow batch size limit if it is unset. Spark's default batches are far
    too large for whole documents, and are buffered both off-heap and in the Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{directory}/{name}.parquet")


def read_tokenizer_file(path: str) -> bytes:
    """Read a file on the driver, resolving relative paths against ``TOKENIZER_DIR`` if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def nulls_last(name: str) -> Column:
    """Return a sort key for an id column that orders nulls last."""
    return F.coalesce(F.col(name).cast("bigint"), F.lit(_MAX_ID))


def document_key() -> Column:
    """Build the ``document`` join key, using a text hash to distinguish null or duplicate ids.

    Keys sort by ``doc_id``, nulls last. Rows with the same id and text have the same key.
    """
    fields = nulls_last("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias(
        "hash"
    )
    return F.struct(*fields).alias("document")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``document, row``, nesting all columns in ``row`` to avoid later name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def from_keyed_rows(keyed_df: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing or appending the columns given in ``updates``."""
    names = keyed_df.schema["row"].dataType.names
    columns = {
        n.lower() if n.lower() in updates else n: F.col("row")[n] for n in names
    } | updates
    return keyed_df.select(*(column.alias(name) for name, column in columns.items()))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a fixed-width lookup table with unique keys: broadcast if small, otherwise salted."""
    lookup_df = lookup_df if is_plain_scan(lookup_df) else materialize(lookup_df)
    return look_up(df, lookup_df, key, how, size=lookup_df.count())
