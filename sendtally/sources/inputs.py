"""Read-only access to the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sendtally import schemas
from sendtally.sources.files import Folder

INPUT_SCHEMAS = {
    "list_pages": schemas.LIST_PAGES,
    "detail_responses": schemas.DETAIL_RESPONSES,
    "series_responses": schemas.SERIES_RESPONSES,
    "campaigns": schemas.CAMPAIGNS,
    "campaign_edits": schemas.CAMPAIGN_EDITS,
    "campaign_details": schemas.CAMPAIGN_DETAILS,
    "campaign_analytics": schemas.FACTS,
    "stored_report": schemas.REPORT,
    "web_sessions": schemas.SESSIONS,
    "bi_conversions": schemas.SALES,
}


@dataclass(frozen=True)
class Inputs:
    """A folder with one ``<table>.parquet`` file or directory per input table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table's Parquet data."""
        return f"{self.folder}/{table}.parquet"

    def __contains__(self, table: str) -> bool:
        return Folder(self.spark, str(self.folder)).holds(f"{table}.parquet")

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))
