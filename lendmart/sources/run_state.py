"""The marker file in a datamart's base directory that records which run wrote it and whether that run finished."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from lendmart.sources.files import read_marker, write_marker

_FILE_NAME = "_RUN"


@dataclass(frozen=True)
class RunState:
    run_id: str
    source_fingerprint: str
    finished: bool = False

    @classmethod
    def read(cls, spark: SparkSession, base_path: str) -> "RunState | None":
        """Return the state of the last run, or None if no state has been recorded."""
        state_json = read_marker(spark, f"{base_path}/{_FILE_NAME}")
        return cls(**json.loads(state_json)) if state_json else None

    def write(self, spark: SparkSession, base_path: str) -> None:
        write_marker(spark, f"{base_path}/{_FILE_NAME}", json.dumps(asdict(self)))
