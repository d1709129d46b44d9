"""The scheduled daily run: extract, build and test silver, build and test gold, then check revenue expectations."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF, wall_clock
from tillhouse.models.silver import SILVER_MODELS
from tillhouse.models.warehouse import SALES_MARTS, Warehouse
from tillhouse.monitoring.ledger import MAX_ERROR_LENGTH, RunLedger
from tillhouse.plans import steps
from tillhouse.quality.suites import (
    GOLD_TESTS,
    SILVER_TESTS,
    ChecksFailedError,
    GatePolicy,
    enforce_quality_gate,
    run_expectations,
    run_tests,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import AppendOnlyTable

logger = logging.getLogger(__name__)

SOURCE = "daily_run"
_STAGE_LOG_SCHEMA = "run_date date, attempt int, stage string, status string, row_count bigint, error_message string"


@dataclass(frozen=True)
class StageResult:
    """The result of a stage. `row_count` is the number of rows written or, for a test stage, of failed tests."""

    status: str
    row_count: int | None = None
    error_message: str | None = None


class StageFailedError(Exception):
    """Raised when a stage fails and downstream stages are skipped. `__cause__` holds the original error."""

    def __init__(self, stage: str, error: Exception):
        super().__init__(f"stage {stage} failed: {error}")
        self.stage = stage


class DailyRun:
    """The pipeline run for one date. Each attempt logs its stages and resumes where the previous one stopped."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run_date: date,
        lake_dir: str | None = None,
    ):
        lake = Lake(spark, lake_dir)
        self.warehouse = Warehouse(
            spark, data_dir, lake.root.path, run_date, share_sales=True, to_inspect=True
        )
        self.run_date = run_date
        self._stage_log = AppendOnlyTable(
            lake.folder("pipeline_meta.stage_log"), _STAGE_LOG_SCHEMA
        )

    def stages(self) -> DataFrame:
        """Return the stage log for all attempts of this run date."""
        return (
            self._stage_log.read()
            .filter(F.col("run_date") == self.run_date)
            .drop("run_date")
        )

    def attempt(self, gate: GatePolicy = GatePolicy.BLOCK) -> None:
        """Run the stages that have not succeeded yet, raising `StageFailedError` for the first failure.

        Each attempt is recorded in the run ledger, so a failure triggers an alert until a later attempt succeeds.
        """
        with RunLedger(self.warehouse.lake).run(SOURCE, self.run_date):
            self._run_open_stages(gate)

    def _run_open_stages(self, gate: GatePolicy) -> None:
        history = self.stages().collect()
        attempt_number = max((row.attempt for row in history), default=0) + 1
        completed_stages = {
            row.stage for row in history if row.status in ("success", "warned")
        }
        errors: dict[str, Exception] = {}

        def run_stage(stage: str, stage_fn: Callable[[], StageResult]) -> None:
            try:
                result = stage_fn()
            except Exception as error:
                errors[stage] = error
                failed_count = (
                    len(error.failed) if isinstance(error, ChecksFailedError) else None
                )
                result = StageResult(
                    "failed", failed_count, str(error)[:MAX_ERROR_LENGTH]
                )
            self._stage_log.note(
                {
                    "run_date": self.run_date,
                    "attempt": attempt_number,
                    "stage": stage,
                    **asdict(result),
                }
            )

        for phase in self._phases(gate):
            pending_stages = {
                stage: stage_fn
                for stage, stage_fn in phase.items()
                if stage not in completed_stages
            }
            if errors:
                pending_stages = dict.fromkeys(
                    pending_stages, lambda: StageResult("skipped")
                )
            run_concurrently(
                self.warehouse.spark,
                *(partial(run_stage, *item) for item in pending_stages.items()),
            )
        for stage, error in errors.items():
            raise StageFailedError(stage, error) from error

    def _phases(self, gate: GatePolicy) -> list[dict[str, Callable[[], StageResult]]]:
        """Return the phases in execution order. Stages within a phase run concurrently."""
        warehouse = self.warehouse
        run_id = str(uuid4())
        run_at = wall_clock()

        def build_models(models: tuple[str, ...]) -> StageResult:
            return StageResult(
                "success", sum(steps.rebuild(warehouse, models, run_at).values())
            )

        def apply_gate(test_results: DataFrame, policy: GatePolicy) -> StageResult:
            failed_count = enforce_quality_gate(test_results, policy)
            return StageResult("warned" if failed_count else "success", failed_count)

        def build_silver() -> StageResult:
            warehouse.hold_silver(True)
            return build_models(tuple(SILVER_MODELS))

        def test_silver() -> StageResult:
            result = apply_gate(run_tests(warehouse, SILVER_TESTS, run_id), gate)
            warehouse.hold_silver(False)
            return result

        return [
            {
                "extract_orders": lambda: StageResult(
                    "success", steps.take_orders(warehouse)["orders"]
                ),
                "extract_products": lambda: StageResult(
                    "success", steps.take_products(warehouse)["products"]
                ),
                "extract_inventory": lambda: StageResult(
                    "success", steps.take_inventory(warehouse)["inventory"]
                ),
            },
            {"silver": build_silver},
            {"silver_tests": test_silver},
            {"gold": lambda: build_models(SALES_MARTS)},
            {
                "gold_tests": lambda: apply_gate(
                    run_tests(warehouse, GOLD_TESTS, run_id), gate
                )
            },
            {
                "revenue_expectation_suite": lambda: apply_gate(
                    run_expectations(warehouse, run_id), GatePolicy.WARN
                )
            },
        ]


def daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = AS_OF,
    gate: GatePolicy = GatePolicy.BLOCK,
    override: bool = True,
    lake_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline and return its stage log. Stages that already succeeded for this date are not rerun.

    If a quality gate blocks the run, `override` resumes it immediately with test failures downgraded to warnings.
    Without it, `StageFailedError` is raised and gold is left as it was, which suits scheduled runs.
    """
    run = DailyRun(spark, data_dir, run_date, lake_dir)
    try:
        run.attempt(gate)
    except StageFailedError as error:
        if not (override and isinstance(error.__cause__, ChecksFailedError)):
            raise
        logger.warning("%s; resuming with warnings only", error)
        run.attempt(GatePolicy.WARN)
    return run.stages().drop("error_message")
