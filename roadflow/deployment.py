"""Storage configuration for a deployment."""

from dataclasses import dataclass, replace

from roadflow.functions.measures import CONGESTION_THRESHOLD
from roadflow.sources.history import HistoryStore, ParquetHistoryStore


@dataclass(frozen=True)
class Deployment:
    """Storage locations and congestion threshold shared by the ingest and publishing jobs."""

    lake: str
    quarantine: str
    processed: str
    analytics: str
    checkpoints: str
    history: HistoryStore
    threshold: float = CONGESTION_THRESHOLD

    @property
    def compacted(self) -> str:
        """Path to the compacted Parquet table of lake readings."""
        return f"{self.analytics}/readings"

    @classmethod
    def under(cls, root: str, **overrides) -> "Deployment":
        """Create a deployment with default paths under ``root``. Keyword arguments override individual fields."""
        paths = {
            name: f"{root}/{name}"
            for name in ("lake", "quarantine", "processed", "analytics", "checkpoints")
        }
        return replace(
            cls(**paths, history=ParquetHistoryStore(f"{root}/history")), **overrides
        )
