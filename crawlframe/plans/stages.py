"""Sequential stage runner that resumes an interrupted pipeline from its first unfinished stage."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from crawlframe.sources.journal import CommitLog

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A job that overwrites its output, together with the settings the output depends on."""

    name: str
    settings: Sequence[object]
    run: Callable[[], object]


def run_stages(spark: SparkSession, out: str, stages: Sequence[Stage]) -> None:
    """Run the stages in order, skipping leading stages that already finished in ``out`` with the same settings."""
    commit_log = CommitLog(spark, f"{out}/_stages")
    stage_keys = [f"{stage.name} {list(stage.settings)}" for stage in stages]
    for index, stage in enumerate(stages):
        finished = commit_log.latest.get("finished", [])
        if finished[: index + 1] == stage_keys[: index + 1]:
            log.info("Skipping the finished stage %s", stage.name)
            continue
        if len(finished) > index:
            commit_log.record(finished=stage_keys[:index])
        log.info("Running the stage %s", stage.name)
        stage.run()
        commit_log.record(finished=stage_keys[: index + 1])
