"""Set up isolated job runs that leave the input tables unchanged."""

from datetime import date

from pyspark.sql import SparkSession

from sendtally.plans.runs import Run
from sendtally.plans.warehouse import Warehouse
from sendtally.session import new_scratch_path
from sendtally.sources.inputs import Inputs
from sendtally.sources.tables import TableSpec

SALE_DAY = date(2022, 6, 1)


def trial(
    spark: SparkSession, folder: str, *table_specs: TableSpec
) -> tuple[Inputs, Run]:
    """Return the inputs and a run in a scratch warehouse with writable copies of the given tables.

    Tables that are missing from the inputs are skipped.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark, new_scratch_path(spark, "trial"))
    for spec in table_specs:
        if spec.name in inputs:
            warehouse[spec].adopt(inputs.path(spec.name))
    return inputs, Run(warehouse)
