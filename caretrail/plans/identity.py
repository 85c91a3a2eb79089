"""Who the patients are, across hospitals and double registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators.audits import link_records
from caretrail.operators.identity import master_index
from caretrail.plans import inputs
from caretrail.sources.storage import Warehouse, overwrite_table

#: Holds names and addresses as written, so it is kept with bronze and its access rights.
INDEX_TABLE = "bronze.patient_index"


def master_patient_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One best record per person, stored with bronze because it holds raw personal data."""
    path = Warehouse.fresh(spark, "identity").path(INDEX_TABLE)
    overwrite_table(master_index(inputs.landed_bronze(spark, tables_dir), link_records(inputs.feed(spark, tables_dir))), path)
    return spark.read.parquet(path)
