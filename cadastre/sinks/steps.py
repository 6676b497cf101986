"""Run independent Spark actions concurrently, isolating their failures."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession

from cadastre.functions.redaction import redact_message

logger = logging.getLogger(__name__)

# Steps are submitted concurrently so that small ones do not leave the cluster idle.
MAX_CONCURRENT_STEPS = 16

Step = Callable[[], DataFrame | None]


@dataclass(frozen=True)
class StepOutcome:
    """Timing of a step, with its ``result`` on success or its ``error`` on failure."""

    started_at: datetime
    elapsed_s: float
    result: DataFrame | None = None
    error: str | None = None


class StepsFailedError(RuntimeError):
    """Raised when one or more steps of a job failed. The remaining steps ran to completion."""

    def __init__(self, failures: Mapping[str, str]) -> None:
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )


def run_steps(
    spark: SparkSession, steps: Mapping[str, Step], log: Callable[[int, str], None]
) -> dict[str, StepOutcome]:
    """Run all steps concurrently, continuing after failures, and log each outcome."""

    def run_step(name: str) -> StepOutcome:
        started_at = datetime.now(UTC)
        timer_start = time.monotonic()
        try:
            result = steps[name]()
        except Exception as error:
            log(logging.ERROR, f"{name}: failed: {format_error(error)}")
            logger.debug("Trace of %s", name, exc_info=True)
            return StepOutcome(
                started_at, time.monotonic() - timer_start, error=format_error(error)
            )
        elapsed_s = time.monotonic() - timer_start
        log(logging.INFO, f"{name}: done in {elapsed_s:.1f}s")
        return StepOutcome(started_at, elapsed_s, result)

    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        # Each step gets its own copy of the caller's job group and other local properties.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_step), name)
            for name in steps
        }
    return {name: future.result() for name, future in futures.items()}


def format_error(error: BaseException) -> str:
    """Format an error's type and message as one line, omitting the stack trace and redacting secrets."""
    lines = str(getattr(error, "java_exception", error)).strip().splitlines() or [""]
    message = lines[-1] if isinstance(error, PythonException) else lines[0]
    return f"{type(error).__name__}: {redact_message(message)}"
