"""Durable progress tracking that lets an interrupted job resume."""

import json

from pyspark.sql import SparkSession

from crawlframe.sources import files


class CommitLog:
    """A directory of sequentially numbered JSON commits, the latest of which holds a job's progress.

    A job writes its output before committing it. Uncommitted output is therefore incomplete, and is
    ignored or rewritten. The log supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark = spark
        self._folder = log_dir
        filenames = files.list_names(spark, log_dir)
        self.notes = int(filenames[-1].removesuffix(".json")) if filenames else 0
        self.latest: dict = (
            json.loads(files.read_text(spark, self._path(self.notes)))
            if filenames
            else {}
        )

    def record(self, **updates) -> None:
        """Append a commit containing the latest state with ``updates`` applied."""
        commit_json = json.dumps(self.latest | updates)
        files.write_new_text(self._spark, self._path(self.notes + 1), commit_json)
        self.notes += 1
        self.latest = json.loads(commit_json)

    def require(self, **settings) -> None:
        """Refuse to go on from progress that was made under other settings."""
        requested_settings = json.loads(json.dumps(settings))
        saved_settings = self.latest.setdefault("settings", requested_settings)
        if saved_settings != requested_settings:
            raise ValueError(
                f"{self._folder} holds the progress of a run with other settings: {saved_settings}"
            )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
