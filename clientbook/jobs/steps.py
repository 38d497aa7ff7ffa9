"""Track the wall-clock times of load steps and the step at which a rejected load failed."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientbook.functions.dates import timestamp_ntz_literal
from clientbook.operators.runs import DONE, FAILED, STEPS

# The step that fails for each rejection reason. All other rejections come from validation.
STEP_BY_REJECTION_REASON = {
    "UNREADABLE": "extract",
    "NO_SHEET": "extract",
    "HEADER_CLASH": "clean",
}


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class StepTimer:
    """Records step timings for the loads processed in one call.

    Those loads go through each step together, so they share its timings. Spark runs some steps in a single pass and
    others concurrently, so step timings overlap.
    """

    def __init__(self) -> None:
        self._started_at = utc_now()
        self._ticks = time.monotonic()
        self._moments: dict[str, list[datetime]] = {step: [] for step in STEPS}

    def _now(self) -> datetime:
        """Return the current UTC time. It is monotonic, even if the system clock is adjusted."""
        return self._started_at + timedelta(seconds=time.monotonic() - self._ticks)

    @contextmanager
    def during(self, *steps: str) -> Iterator[None]:
        """Attribute a block's run time to the given steps. A step spans from its first block to its last."""
        started_at = self._now()
        yield
        for step in steps:
            self._moments[step] += [started_at, self._now()]

    def run_columns(self) -> dict[str, Column]:
        """Build timing columns for runs ending now, deriving the `steps` each reached from `verdict` and `error_message`."""
        when_clauses = " ".join(
            f"WHEN '{reason}' THEN {STEPS.index(step) + 1}"
            for reason, step in STEP_BY_REJECTION_REASON.items()
        )
        last_step_no = f"IF(passed, {len(STEPS)}, CASE verdict {when_clauses} ELSE {STEPS.index('validate') + 1} END)"

        def build_step_struct(step_no: int, step: str) -> str:
            is_failed = f"NOT passed AND {last_step_no} = {step_no}"
            timestamps = self._moments[step]
            return f"""struct(
                {step_no} AS step_no, '{step}' AS step_name, IF({is_failed}, '{FAILED}', '{DONE}') AS step_status,
                TIMESTAMP_NTZ '{min(timestamps)}' AS step_started_at, TIMESTAMP_NTZ '{max(timestamps)}' AS step_finished_at,
                IF({is_failed}, error_message, NULL) AS step_error)"""

        steps = F.expr(
            f"slice(array({', '.join(build_step_struct(*step) for step in enumerate(STEPS, 1))}), 1, {last_step_no})"
        )
        return {
            "started_at": timestamp_ntz_literal(self._started_at),
            "finished_at": timestamp_ntz_literal(self._now()),
            "steps": steps,
        }
