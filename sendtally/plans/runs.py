"""Track the jobs executed under one run id in a durable completion log."""

import re
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sendtally.plans.quarantine import write_rejects
from sendtally.plans.warehouse import Warehouse
from sendtally.sources.files import Folder
from sendtally.sources.tables import IdempotencyKey


class Run:
    """A pipeline run and its job log. Reusing a run id resumes the existing log."""

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.warehouse = warehouse
        self.id = run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        if not re.fullmatch(r"[A-Za-z0-9][\w.+-]*", self.id):
            raise ValueError(f"The run id {self.id!r} cannot be used as a folder name")
        self._folder = Folder(warehouse.spark, f"{warehouse.root}/run_log/{self.id}")
        self.log: list[dict[str, Any]] = [
            self._folder.read(name) for name in self._folder.names()
        ]

    def entry(self, job: str) -> dict[str, Any] | None:
        """Return the latest log entry for ``job``, or None if it has not completed in this run."""
        return next(
            (entry for entry in reversed(self.log) if entry["job"] == job), None
        )

    def record(self, job: str, **figures: Any) -> None:
        """Log the completion of ``job`` with its row counts."""
        entry = {
            "run_id": self.id,
            "job": job,
            "at": datetime.now(UTC).isoformat(),
            **figures,
        }
        self._folder.publish(f"{len(self.log):04d}.json", entry)
        self.log.append(entry)

    def quarantine(self, job: str, *rejects: DataFrame) -> int:
        """Quarantine a job's rejected rows and return their count. Retries are idempotent."""
        key = IdempotencyKey(job, f"{self.id}/{len(self.log)}")
        table = self.warehouse.quarantine_of(self.id)
        if table.has(key):
            return table.read().filter(col("job") == job).count()
        return write_rejects(table, rejects, job, key, self.id)
