"""Build the input tables for load curves, models and sensor analyses from the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.functions.times import format_instant
from plugtide.operators.promotion import to_typed_readings
from plugtide.schemas import (
    DOCUMENTS_SCHEMA,
    PLUG_READINGS_SCHEMA,
    SENSOR_READINGS_SCHEMA,
)
from plugtide.scratch import materialize
from plugtide.sources.dataset import table_path
from plugtide.sources.results import overwrite
from plugtide.sources.store import read_documents
from plugtide.sources.tables import to_struct_type

TABLES_BY_KIND = {
    "plug": ("plug_readings", PLUG_READINGS_SCHEMA),
    "sensor": ("sensor_readings", SENSOR_READINGS_SCHEMA),
    "other": ("other_documents", DOCUMENTS_SCHEMA),
}


def write_reading_tables(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write the store's plug readings, sensor readings and other documents as a dataset under ``output``.

    The store is read once, and a rerun overwrites all three tables. Returns the output of
    ``to_typed_readings`` for all documents, without the ``doc`` column.
    """
    typed = to_typed_readings(read_documents(spark, store))
    staged = materialize(
        typed.withColumn("doc", F.expr("if(kind = 'other', doc, NULL)")),
        partition_by="kind",
    )
    with_ts = staged.withColumn(
        "ts", F.when(F.isnotnull("measured_at"), format_instant("measured_at"))
    )
    for kind, (table, schema) in TABLES_BY_KIND.items():
        table_df = with_ts.filter(F.col("kind") == kind).select(
            to_struct_type(schema).names
        )
        overwrite(spark, table_df.write.format("parquet"), table_path(output, table))
    return staged.select(typed.drop("doc").columns)
