"""Definitions and storage locations of the tables that the jobs maintain."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from sendtally import schemas
from sendtally.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    STRING_MAP,
    STRING_ARRAY,
    TIMESTAMP,
    UTM_COLUMNS,
    record,
)
from sendtally.session import create_empty_df
from sendtally.sources.files import Folder
from sendtally.sources.tables import Table, TableSpec

# Bucket count for tables with about one row per campaign. Updating a campaign rewrites one bucket.
ID_BUCKETS = 16

CATALOGUE = TableSpec("campaigns", schemas.CAMPAIGNS, buckets=ID_BUCKETS)
DETAILS = TableSpec("campaign_details", schemas.CAMPAIGN_DETAILS, buckets=ID_BUCKETS)
FACTS = TableSpec("campaign_analytics", schemas.FACTS, "date")
PUSH_FACTS = TableSpec("campaign_analytics_push", schemas.PUSH_FACTS)
REPORT = TableSpec("stored_report", schemas.REPORT, "date")

DETAIL_SUMMARIES = TableSpec(
    "detail_summaries",
    record(
        id=STRING,
        last_sent=TIMESTAMP,
        updated_at=TIMESTAMP,
        channels=STRING_ARRAY,
        messages=INT,
        archived=BOOLEAN,
        draft=BOOLEAN,
        conversion_behaviors=STRING,
        extra=STRING_MAP,
    ),
)
MESSAGES = TableSpec(
    "campaign_messages",
    record(
        id=STRING,
        message_key=STRING,
        channel=STRING,
        name=STRING,
        text=STRING,
        extra=STRING_MAP,
    ),
)
RECENT_SENDS = TableSpec(
    "recent_sends",
    record(
        send_day=DATE,
        channel_family=STRING,
        id=STRING,
        name=STRING,
        channels=STRING_ARRAY,
        last_sent=TIMESTAMP,
        updated_at=STRING,
        messages=INT,
        extra=STRING_MAP,
    ),
    "send_day",
)
NAME_HISTORY = TableSpec(
    "name_history",
    record(
        id=STRING, version=INT, name=STRING, valid_from=TIMESTAMP, valid_to=TIMESTAMP
    ),
)
SNAPSHOTS = TableSpec(
    "variation_snapshots",
    record(
        date=DATE,
        id=STRING,
        name=STRING,
        utm_source=STRING,
        channel=STRING,
        position=INT,
        variation_name=STRING,
        variation=STRING,
    ),
    "date",
)
SESSION_SHARDS = TableSpec(
    "session_shards", StructType([*schemas.SESSIONS, StructField("day", DATE)]), "day"
)
REACH_SKETCHES = TableSpec(
    "reach_sketches", record(date=DATE, source=STRING, sketch=BinaryType()), "date"
)
QUARANTINE = TableSpec(
    "quarantine",
    record(
        run_id=STRING,
        job=STRING,
        source_table=STRING,
        reason=STRING,
        request_id=LONG,
        id=STRING,
        date=DATE,
        body=STRING,
    ),
)

ADDED_CAMPAIGNS = TableSpec(
    "added_campaigns",
    record(
        id=STRING,
        edit_id=LONG,
        name=STRING,
        tags=STRING_ARRAY,
        last_edited=TIMESTAMP,
        batch=STRING,
    ),
    buckets=ID_BUCKETS,
)
APPLIED_RESPONSES = TableSpec(
    "applied_responses", record(date=DATE, id=STRING, request_id=LONG), "date"
)
LATEST_TIMES = TableSpec(
    "latest_times",
    record(id=STRING, last_sent=TIMESTAMP, updated_at=TIMESTAMP, responses=LONG),
    buckets=ID_BUCKETS,
)
RESPONSE_HEALTH = TableSpec(
    "response_health",
    record(
        hour_start=TIMESTAMP,
        responses=LONG,
        failed=LONG,
        without_data=LONG,
        failure_rate=DOUBLE,
    ),
)
DAILY_TRAFFIC = TableSpec(
    "daily_traffic",
    record(
        day=DATE,
        source=STRING,
        medium=STRING,
        sessions=LONG,
        purchases=LONG,
        web_revenue=LONG,
        late_sessions=LONG,
    ),
    "day",
)
LIVE_ATTRIBUTION = TableSpec(
    "live_attribution",
    record(
        date=DATE,
        id=STRING,
        **dict.fromkeys(UTM_COLUMNS, STRING),
        ga_visit=LONG,
        ga_bounces=LONG,
        ga_transaction=LONG,
        ga_revenue=LONG,
    ),
    "date",
)
CONVERSION_SESSIONS = TableSpec(
    "conversion_sessions",
    record(
        day=DATE,
        session_id=LONG,
        is_purchase=BOOLEAN,
        visitor_id=LONG,
        visit_start=TIMESTAMP,
        source=STRING,
        medium=STRING,
        campaign=STRING,
        web_revenue=LONG,
    ),
    "day",
)

# Tables whose schemas are published to other teams. They are created before any load.
REGISTERED_TABLES = (FACTS, PUSH_FACTS)

TABLES = {
    spec.name: spec
    for spec in (
        CATALOGUE,
        DETAILS,
        FACTS,
        PUSH_FACTS,
        REPORT,
        DETAIL_SUMMARIES,
        MESSAGES,
        RECENT_SENDS,
        NAME_HISTORY,
        SNAPSHOTS,
        SESSION_SHARDS,
        REACH_SKETCHES,
        ADDED_CAMPAIGNS,
        APPLIED_RESPONSES,
        LATEST_TIMES,
        RESPONSE_HEALTH,
        DAILY_TRAFFIC,
        LIVE_ATTRIBUTION,
        CONVERSION_SESSIONS,
    )
}


class Warehouse:
    """Tables stored under one root folder. ``locations`` overrides paths by table name."""

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._locations = dict(locations or {})
        self._tables: dict[str, Table] = {}
        self._is_published = False
        if unknown_tables := self._locations.keys() - {*TABLES, QUARANTINE.name}:
            raise ValueError(
                f"There is no table called {', '.join(sorted(unknown_tables))}"
            )

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(self.spark, self.location(spec), spec)
            if self._is_published:
                self._tables[spec.name].publish()
        return self._tables[spec.name]

    def location(self, spec: TableSpec) -> str:
        """Return a table's storage path."""
        return self._locations.get(spec.name, f"{self.root}/{spec.name}")

    def quarantine_of(self, writer: str) -> Table:
        """Return the quarantine table dedicated to one run or stream."""
        return Table(self.spark, f"{self.location(QUARANTINE)}/{writer}", QUARANTINE)

    def quarantined(self) -> DataFrame:
        """Read the quarantined rows from all runs and streams."""
        writers = Folder(self.spark, self.location(QUARANTINE)).names()
        folders = [
            folder for name in writers for folder in self.quarantine_of(name).folders()
        ]
        if not folders:
            return create_empty_df(self.spark, QUARANTINE.schema)
        return self.spark.read.schema(QUARANTINE.schema).parquet(*folders)

    def publish(self) -> list[str]:
        """Register the existing tables as SQL views in this session and return their names.

        The views reflect every write made through this warehouse, and tables it creates later are
        registered too. Use ``sql`` to also see later writes from other processes.
        """
        existing_tables = [self[spec] for spec in TABLES.values() if self[spec].exists]
        self._tables = {table.spec.name: table for table in existing_tables}
        self._is_published = True
        for table in existing_tables:
            table.publish()
        return list(self._tables)

    def sql(self, query: str) -> DataFrame:
        """Run SQL against the latest versions of the stored tables, including ``quarantine``."""
        self.reopened().publish()
        self.quarantined().createOrReplaceTempView(QUARANTINE.name)
        return self.spark.sql(query)

    def existing(self, spec: TableSpec) -> Table:
        """Return a required table. Raise if it is missing, as that indicates a wrong location."""
        if not self[spec].exists:
            raise FileNotFoundError(
                f"There is no table {spec.name} at {self[spec].path}"
            )
        return self[spec]

    def reopened(self) -> "Warehouse":
        """Return a new instance at the latest table versions, including other writers' commits."""
        refreshed = Warehouse(self.spark, self.root, self._locations)
        refreshed._is_published = self._is_published
        return refreshed

    def ensure_tables(
        self, specs: Iterable[TableSpec] = REGISTERED_TABLES
    ) -> list[str]:
        """Create only the tables in ``specs`` that do not exist yet, and return their names."""
        return [spec.name for spec in specs if self[spec].create_if_absent()]
