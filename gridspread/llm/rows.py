"""Helpers for adding computed columns to a corpus and filtering its rows by keep/drop decisions."""

import uuid
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridspread.llm.text import iter_batch_slices
from gridspread.operators.joins import broadcast_if_small
from gridspread.sources.scratch import materialize, new_location, scratch_scope

Model = TypeVar("Model")
IDENTITY_COLUMNS = ("doc_id", "text_hash")
BATCH_BYTES = 4 << 20
_SOURCE_FILES_PER_FILE = 16
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at BATCH_BYTES, unless a limit is already configured.

    Text columns fill Spark's default 64 MB batches, and neither the JVM nor a reused worker releases those buffers.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def select_with_text_hash(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, adding a ``text_hash`` to distinguish rows with the same id."""
    text = F.col("text").cast("string")
    return docs_df.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size and return a loader that tasks call to deserialise their own copy."""
    model_broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(model_broadcast.value)


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is much smaller than its source to avoid one small file per shuffle partition."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, len(df.inputFiles()) // _SOURCE_FILES_PER_FILE))


def materialize_small(df: DataFrame, label: str) -> DataFrame:
    return materialize(repartition_for_write(df), label)


def materialize_job_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Write the job's result to the shared directory, delete its intermediate tables and read the result back."""
    path = new_location(spark, label)
    with scratch_scope(spark):
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def annotate(
    df: DataFrame,
    input_col: Column,
    schema: str,
    make_batch_fn: Callable[[], Callable[[pa.Array], list]],
) -> DataFrame:
    """Add the columns in ``schema`` via an Arrow UDF, replacing any of the same name. Only ``input_col`` leaves the JVM.

    ``make_batch_fn`` runs once per task and returns a function that maps a slice of ``input_col`` to the output columns.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for batch_slice in iter_batch_slices(batch):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(batch_fn(batch[batch_slice]), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Marked nondeterministic only to stop the optimiser from re-evaluating the UDF for every use of its result.
    annotate_udf = F.arrow_udf(evaluate, result_type).asNondeterministic()
    result_col = f"result_{uuid.uuid4().hex}"
    new_columns = {name: F.col(result_col)[name] for name in result_type.names}
    return (
        df.withColumn(result_col, annotate_udf(input_col))
        .withColumns(new_columns)
        .drop(result_col)
    )


def filter_by_verdicts(docs_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Filter ``docs_df`` by the ``kept`` flag in ``verdicts_df`` (doc_id, text_hash, kept), preserving all columns.

    Rows without a verdict are kept. If rows with the same id and text have conflicting verdicts, exactly one is kept.
    """
    drop_keys_df = materialize_small(
        verdicts_df.groupBy(*IDENTITY_COLUMNS)
        .agg(F.bool_and("kept").alias("all_kept"), F.bool_or("kept").alias("one_kept"))
        .where(~F.col("all_kept")),
        "losses",
    )
    n_drop_keys, n_dedup_keys = drop_keys_df.agg(
        F.count("*"), F.count_if("one_kept")
    ).first()
    rows_df = docs_df.select(F.struct("*").alias("row"))
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.xxhash64("row.text") == F.col("text_hash")
    )
    filtered_df = rows_df.join(
        broadcast_if_small(drop_keys_df, n_drop_keys), join_condition, "left_anti"
    )
    if n_dedup_keys:
        duplicates_df = rows_df.join(
            broadcast_if_small(drop_keys_df.where("one_kept"), n_dedup_keys),
            join_condition,
        )
        filtered_df = filtered_df.union(
            duplicates_df.groupBy(*IDENTITY_COLUMNS)
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
            .select("row")
        )
    return filtered_df.select("row.*")
