"""Declarative table checks, evaluated in a single pass over each table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.decimals import zero_if_null
from tillhouse.operators.frames import create_literal_df, stack


@dataclass(frozen=True)
class Check:
    """A data quality check on a column. Nulls fail only `not_null`; bounds are inclusive."""

    name: str
    column: str = ""
    accepted: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    parent: str | None = None

    def suspects(self) -> tuple[Column, Column]:
        """Return a predicate for rows that may fail the check, and the value to group them by."""
        null_value = F.lit(None).cast("string")
        if self.name == "row_count":
            return F.lit(True), null_value
        column = F.col(self.column)
        if self.name == "not_null":
            return column.isNull(), null_value
        if self.name == "between":
            return ~column.between(*self.bounds), null_value
        if self.name == "accepted_values":
            return ~column.isin(*self.accepted), column.cast("string")
        return column.isNotNull(), column.cast("string")


def not_null(*columns: str) -> list[Check]:
    """Require each column to contain no nulls."""
    return [Check("not_null", column) for column in columns]


def unique(*columns: str) -> list[Check]:
    """Require each column to contain no duplicate values."""
    return [Check("unique", column) for column in columns]


def accepted_values(column: str, accepted: Sequence[str]) -> list[Check]:
    """Require every value to exactly match one of `accepted`."""
    return [Check("accepted_values", column, accepted=tuple(accepted))]


def between(column: str, min_value: int, max_value: int) -> list[Check]:
    """Require every value to be between `min_value` and `max_value`, inclusive."""
    return [Check("between", column, bounds=(min_value, max_value))]


def relationships(column: str, parent: str) -> list[Check]:
    """Require every value to exist in the column of the same name in the `parent` table."""
    return [Check("relationships", column, parent=parent)]


def row_count(min_rows: int, max_rows: int) -> list[Check]:
    """Require the table's row count to be between `min_rows` and `max_rows`, inclusive."""
    return [Check("row_count", bounds=(min_rows, max_rows))]


# Added to every table's checks to compute its total row count.
_ROW_COUNT_CHECK = Check("row_count")

_CHECK_DEFINITION_SCHEMA = "check_id int, table_name string, column_name string, check_name string, bounds array<bigint>"


class _BoundCheck(NamedTuple):
    """A check bound to its table, with the ID used to aggregate its results."""

    check_id: int
    table: str
    check: Check


def _select_values_to_check(
    table_name: str, df: DataFrame, bound_checks: Sequence[_BoundCheck]
) -> DataFrame:
    """Select candidate values for the table's own checks (flagged `own`) and parent keys for checks referencing it."""
    candidates = []
    for check_id, checked_table, check in bound_checks:
        for is_own_check, source_table in (
            (True, checked_table),
            (False, check.parent),
        ):
            if source_table == table_name:
                predicate, value = check.suspects()
                candidates.append(
                    F.when(
                        predicate,
                        F.struct(
                            F.lit(check_id), value.alias("value"), F.lit(is_own_check)
                        ),
                    )
                )
    return (
        df.select(F.inline(F.array(*candidates)))
        .toDF("check_id", "value", "own")
        .filter("check_id IS NOT NULL")
    )


def _count_failures(
    candidates_df: DataFrame, bound_checks: Sequence[_BoundCheck]
) -> DataFrame:
    """Count failing `rows` and distinct failing `values` for each check_id that has failures."""
    is_unique_check = F.col("check_id").isin(
        [check_id for check_id, _, check in bound_checks if check.name == "unique"]
    )
    return (
        candidates_df.groupBy("check_id", "value")
        .agg(
            F.count_if("own").alias("rows"), F.bool_or(~F.col("own")).alias("in_parent")
        )
        .filter((F.col("rows") > is_unique_check.cast("int")) & ~F.col("in_parent"))
        .groupBy("check_id")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("values"))
    )


def evaluate_checks(
    checks_by_table: Mapping[str, Sequence[Check]],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Evaluate every table's checks without stopping at failures.

    Returns table_name, column_name, check_name, failing_rows, failing_values (a distinct count),
    total_rows and passed. Rows are pre-aggregated by check and value before the single shuffle,
    so skewed values add no extra cost.
    """
    table_checks = (
        (name, check)
        for name, checks in checks_by_table.items()
        for check in (_ROW_COUNT_CHECK, *checks)
    )
    bound_checks = [
        _BoundCheck(check_id, *pair) for check_id, pair in enumerate(table_checks)
    ]
    table_names = dict.fromkeys(
        [
            *checks_by_table,
            *(check.parent for _, _, check in bound_checks if check.parent),
        ]
    )
    failures_df = _count_failures(
        stack(
            *(
                _select_values_to_check(name, read_table(name), bound_checks)
                for name in table_names
            )
        ),
        bound_checks,
    )

    check_definitions = (
        dict(
            check_id=check_id,
            table_name=name,
            column_name=check.column,
            check_name=check.name,
            bounds=check.bounds,
        )
        for check_id, name, check in bound_checks
    )
    is_row_count_check = F.col("check_name") == "row_count"
    num_rows = zero_if_null("rows")
    in_bounds = num_rows.between(F.get("bounds", 0), F.get("bounds", 1))
    return (
        create_literal_df(
            failures_df.sparkSession, _CHECK_DEFINITION_SCHEMA, check_definitions
        )
        .join(failures_df, "check_id", "left")
        .withColumn(
            "total_rows",
            F.max(F.when(is_row_count_check, num_rows)).over(
                Window.partitionBy("table_name")
            ),
        )
        .filter(~is_row_count_check | F.col("bounds").isNotNull())
        .select(
            "table_name",
            "column_name",
            "check_name",
            F.when(~is_row_count_check, num_rows).alias("failing_rows"),
            F.when(~is_row_count_check, zero_if_null("values")).alias("failing_values"),
            "total_rows",
            F.when(is_row_count_check, in_bounds)
            .otherwise(num_rows == 0)
            .alias("passed"),
        )
    )
