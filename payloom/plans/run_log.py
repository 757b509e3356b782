"""Persistent log of task attempts, used to resume interrupted runs."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from time import sleep
from typing import Any

from payloom.sources.filesystem import Location

log = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"


class RunLog:
    """A log that stores one JSON file per task attempt in a per-run directory."""

    def __init__(self, folder: Location):
        self._folder = folder
        self.entries: list[dict] = [
            (folder / name).read_json() for name in folder.names("*.json")
        ]

    def record(self, task: str, outcome: str, detail: Any) -> None:
        entry = {
            "task": task,
            "outcome": outcome,
            "at": datetime.now(UTC).isoformat(),
            "detail": detail,
        }
        (self._folder / f"{len(self.entries):06d}.json").create_json(entry)
        self.entries.append(entry)

    def failed_task(self, tasks: Sequence[str]) -> str | None:
        """Return the first task in `tasks` whose latest attempt failed, or None."""
        outcomes = {entry["task"]: entry["outcome"] for entry in self.entries}
        return next((task for task in tasks if outcomes.get(task) == FAILED), None)

    def run_once(
        self, task: str, action: Callable[[], Any], retries: int, retry_delay: float
    ) -> Any:
        """Run the task and return its result, or return the logged result if it already succeeded.

        Failures are retried up to `retries` times, waiting `retry_delay` seconds between attempts; the
        final error is re-raised. The result must be JSON-serializable.
        """
        for entry in self.entries:
            if (entry["task"], entry["outcome"]) == (task, SUCCEEDED):
                log.info("Task %s is already done", task)
                return entry["detail"]
        try:
            result = action()
        except Exception as error:
            self.record(task, FAILED, f"{type(error).__name__}: {error}")
            if retries <= 0:
                raise
            log.warning(
                "Task %s failed and is tried again in %g seconds: %s",
                task,
                retry_delay,
                error,
            )
            sleep(retry_delay)
            return self.run_once(task, action, retries - 1, retry_delay)
        self.record(task, SUCCEEDED, result)
        return result
