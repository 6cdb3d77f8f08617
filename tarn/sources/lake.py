"""Directory layout of the data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tarn.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class Lake:
    """Builds paths under a data lake's base directory."""

    base: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared directory, deleted on application exit."""
        return cls(ScratchFolder(spark, "lake").path)

    def folder(self, *parts: str) -> str:
        """Join ``parts`` onto the base path."""
        return "/".join((self.base.rstrip("/"), *parts))

    def raw(self, name: str) -> str:
        """Return the path for data as delivered, including PII. Jobs never modify it."""
        return self.folder("raw", name)

    def processed(self, name: str) -> str:
        """Return the path for a cleaned, typed and masked table."""
        return self.folder("processed", name)

    def curated(self, name: str) -> str:
        """Return the path for ready-to-use models, predictions or summaries."""
        return self.folder("curated", name)

    def quarantine(self, name: str) -> str:
        """Return the path for rejected rows and reasons. Restrict access as for the raw layer."""
        return self.folder("quarantine", name)

    def catalog(self, name: str) -> str:
        """Return the path for crawled schema and partition metadata."""
        return self.folder("catalog", name)

    def logs(self, name: str) -> str:
        """Return the path for job logs, workflow records or alarm outboxes."""
        return self.folder("logs", name)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return self.folder("checkpoints", name)

    @property
    def run_log(self) -> str:
        """The path of the run log that all jobs append to."""
        return self.logs("runs")
