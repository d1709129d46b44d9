"""Data contracts: schema and value rules for incoming rows. Violations are reported but never block a load."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_text
from tillhouse.operators.frames import stack
from tillhouse.operators.joins import lookup_join
from tillhouse.quality.log import QualityLog
from tillhouse.session import cached
from tillhouse.sources.schemas import ORDER_STATUSES

logger = logging.getLogger(__name__)

MAX_FAILURE_CASE_LENGTH = 500


@dataclass(frozen=True)
class Field:
    """A required column and the rules for its values. Nulls can violate only the `nullable` rule."""

    name: str
    data_type: str = "string"
    nullable: bool = False
    unique: bool = False
    accepted: tuple[str, ...] = ()
    at_least: int | None = None
    above: int | None = None

    def coerced(self, source_type: str) -> Column:
        """Cast the column from `source_type` to its declared type. Values that cannot be cast become null."""
        value = F.col(self.name)
        return (
            parse_text(value, self.data_type)
            if source_type == "string"
            else value.try_cast(self.data_type)
        )

    def breaches(self, source_type: str) -> list[tuple[str, Column]]:
        """Return a (rule name, violation condition) pair for each row-level rule."""
        raw_value = F.col(self.name)
        value = self.coerced(source_type)
        rules = [("type", raw_value.isNotNull() & value.isNull())]
        if not self.nullable:
            rules.append(("not_null", raw_value.isNull()))
        if self.accepted:
            rules.append(("accepted_values", ~value.isin(*self.accepted)))
        if self.at_least is not None:
            rules.append(("min_value", value < self.at_least))
        if self.above is not None:
            rules.append(("min_value", value <= self.above))
        return rules


def _build_violation(column: str, check_name: str, value: Column) -> Column:
    failure_case = F.substring(value.cast("string"), 1, MAX_FAILURE_CASE_LENGTH)
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(check_name).alias("check_name"),
        failure_case.alias("failure_case"),
    )


@dataclass(frozen=True)
class Contract:
    """The fields that a source must provide. Extra columns are allowed."""

    table: str
    fields: tuple[Field, ...]

    def coerce(self, rows: DataFrame) -> DataFrame:
        """Cast the contract's columns in `rows` to their declared types."""
        source_types = dict(rows.dtypes)
        return rows.withColumns(
            {
                field.name: field.coerced(source_types[field.name])
                for field in self.fields
            }
        )

    def violations(
        self, rows: DataFrame, identify: Sequence[str] = (), batch: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per input row and violated rule: `identify` columns, column_name, check_name, failure_case.

        Uniqueness is checked within each group of the `batch` columns. A missing column is reported once.
        """
        source_types = dict(rows.dtypes)
        present_fields = [field for field in self.fields if field.name in source_types]
        id_columns = [
            name if name in source_types else F.lit(None).cast("string").alias(name)
            for name in identify
        ]

        checks = [
            F.when(
                is_violated, _build_violation(field.name, check_name, F.col(field.name))
            )
            for field in present_fields
            for check_name, is_violated in field.breaches(source_types[field.name])
        ]
        violation_dfs = (
            [rows.select(*id_columns, F.explode(F.array(*checks)).alias("violation"))]
            if checks
            else []
        )
        for name in (field.name for field in present_fields if field.unique):
            key_columns = [*batch, name]
            duplicates_df = (
                rows.groupBy(*key_columns).count().filter("count > 1").drop("count")
            )
            violation = _build_violation(name, "unique", F.col(name)).alias("violation")
            violation_dfs.append(
                lookup_join(rows, duplicates_df, key_columns, "left_semi").select(
                    *id_columns, violation
                )
            )
        for name in (
            field.name for field in self.fields if field.name not in source_types
        ):
            violation = _build_violation(name, "column_present", F.lit(name)).alias(
                "violation"
            )
            violation_dfs.append(rows.sparkSession.range(1).select(violation))
        combined_df = stack(rows.limit(0).select(*id_columns), *violation_dfs)
        return combined_df.filter("violation IS NOT NULL").select(
            *identify, "violation.*"
        )


ORDERS = Contract(
    "orders",
    (
        Field("order_id", unique=True),
        Field("customer_id"),
        Field("status", accepted=ORDER_STATUSES),
        Field("total_amount", "decimal(12,2)", at_least=0),
        Field("created_at", "timestamp"),
    ),
)
PRODUCTS = Contract(
    "products",
    (
        Field("product_id", unique=True),
        Field("title"),
        Field("price", "decimal(10,2)", above=0),
        Field("category", nullable=True),
    ),
)
# Negative stock and duplicate SKUs are expected in inventory count files; the silver layer handles them.
INVENTORY = Contract(
    "inventory",
    (
        Field("sku_id"),
        Field("product_id"),
        Field("warehouse_id"),
        Field("quantity_on_hand", "int"),
        Field("reorder_point", "int"),
    ),
)


def validate(
    rows: DataFrame,
    contract: Contract,
    log: QualityLog,
    run_id: str | None,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Log every violation and return `rows`, cast to the declared types if all are valid and otherwise unchanged.

    Validation must never block a load, so any exception is caught and logged as a warning.
    """
    try:
        with cached(contract.violations(rows, batch=batch)) as violations_df:
            if violations_df.isEmpty():
                return contract.coerce(rows)
            log_columns = {
                "table_name": F.lit(contract.table),
                "check_result": F.lit("fail"),
                "failing_rows": F.lit(1),
            }
            log.record(
                violations_df.withColumns(log_columns).withColumnRenamed(
                    "failure_case", "details"
                ),
                run_id,
            )
            logger.warning(
                "%s breaks its data contract; see the quality log", contract.table
            )
    except Exception:
        logger.warning("could not validate %s", contract.table, exc_info=True)
    return rows
