"""Mix sources into a single training order using weights that vary over the course of training.

Integrating a source's weight gives its cumulative demand for words at each point in training.
Inverting that function gives each document a position, and sorting by position produces the mix.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import document_key, text_or_empty, join_document_rows
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.session import checkpoint

# Each source is weighted individually, so a higher-cardinality source column is rejected as a mistake.
MAX_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DEMAND_SCHEMA = (
    "name string, source_size bigint, target double,"
    " phases array<struct<start double, length double, met double, rate double, growth double>>"
)

Source = str | None


@dataclass(frozen=True)
class Schedule:
    """A piecewise-linear schedule: a source's `weights` at evenly spaced points from the start to the end of training."""

    weights: tuple[float, ...]

    def __post_init__(self):
        if len(self.weights) < 2 or not all(
            0 <= weight < math.inf for weight in self.weights
        ):
            raise ValueError(
                "a schedule needs two or more finite weights, none of them negative"
            )

    def areas(self) -> list[float]:
        """Return the integral of the weight over each phase between consecutive points."""
        return [
            (start_weight + end_weight) / 2 / (len(self.weights) - 1)
            for start_weight, end_weight in pairwise(self.weights)
        ]

    def phases(self) -> list[dict]:
        """Return the phases with non-zero demand.

        At time `t` into a phase, the cumulative share of total demand is met + rate * t + growth * t^2 / 2.
        """
        areas = self.areas()
        phase_length = 1 / len(areas)
        total_area = sum(areas)
        return [
            {
                "start": i * phase_length,
                "length": phase_length,
                "met": cumulative_area / total_area,
            }
            | {
                "rate": start_weight / total_area,
                "growth": (end_weight - start_weight) / phase_length / total_area,
            }
            for i, ((start_weight, end_weight), cumulative_area) in enumerate(
                zip(pairwise(self.weights), accumulate(areas, initial=0))
            )
            if start_weight or end_weight
        ]


# Maps the corpus's sources (sorted by code point, nulls last) to their schedules.
Curriculum = Callable[[Sequence[Source]], Mapping[Source, Schedule]]


def allocate_budget(
    weights: Mapping[Source, float], limits: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate `budget` by weight, capping each source at its limit and redistributing the excess."""
    targets = dict.fromkeys(limits, 0.0)
    saturation_order = sorted(
        (source for source in limits if weights[source]),
        key=lambda source: limits[source] / weights[source],
    )
    remaining_weights = reversed(
        list(accumulate(weights[source] for source in reversed(saturation_order)))
    )
    for source, remaining_weight in zip(saturation_order, remaining_weights):
        targets[source] = float(
            min(limits[source], budget * weights[source] / remaining_weight)
        )
        budget -= targets[source]
    return targets


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the training positions of each document in `docs` (doc_id, text, source).

    Returns doc_id, document, source, `size` in words, `source_size`, the source's `target` and
    `positions`: one value from 0 to 1 for each time the document is sampled. A budget of
    `budget_share` times the total word count is allocated by mean weight, with each source capped at
    `max_epochs` epochs. Documents are sampled whole, in an order fixed by `seed`, so each source's
    word count is within half a document of its target. The result is deterministic regardless of
    input partitioning.

    Null is a valid source; a source without a schedule gets no budget. Null, empty and blank texts
    have size 0 and are never sampled. Rows are deduplicated on id, text and source, and ids may be
    null. Other columns are ignored, and empty input returns no rows.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes_df = checkpoint(
        docs.select(
            document_key("source"), F.col("source").cast("string"), word_count
        ).distinct()
    )
    source_sizes = dict(
        doc_sizes_df.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")

    schedules = dict.fromkeys(source_sizes, Schedule((0, 0))) | dict(
        curriculum(list(source_sizes))
    )
    weights = {source: sum(schedule.areas()) for source, schedule in schedules.items()}
    limits = {
        source: max_epochs * num_words for source, num_words in source_sizes.items()
    }
    demand_rows = [
        {
            "name": source,
            "source_size": source_sizes[source],
            "target": target,
            "phases": schedules[source].phases(),
        }
        for source, target in allocate_budget(
            weights, limits, budget_share * sum(source_sizes.values())
        ).items()
    ]

    randomised_df = doc_sizes_df.withColumn("draw", F.xxhash64(F.lit(seed), "document"))
    offsets_df = with_running_aggregates(
        randomised_df, ["source"], ["draw", "document"], sums={"ahead": F.col("size")}
    )
    demand_df = F.broadcast(
        create_literal_df(docs.sparkSession, _DEMAND_SCHEMA, demand_rows)
    )
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size") + F.col("ahead") + F.col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (F.col("size") > 0) & (midpoint < F.col("target"))
    )
    positions = F.transform(
        sampled_midpoints,
        lambda midpoint: _time_at_demand_share(
            midpoint / F.col("target"), F.col("phases")
        ),
    )
    return offsets_df.join(demand_df, F.col("source").eqNullSafe(F.col("name"))).select(
        "document.doc_id",
        "document",
        "source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )


def mix_sources(
    docs: DataFrame,
    curriculum: Curriculum,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by `plan_mix` with all their columns, once per position, range-sorted into training order."""
    plan_df = plan_mix(docs, curriculum, budget_share, max_epochs, seed).select(
        "document", "positions"
    )
    samples_df = join_document_rows(plan_df, docs, "source").select(
        "document", "row", F.explode("positions").alias("position")
    )
    return samples_df.orderBy("position", "document").select("row.*")


def _time_at_demand_share(share: Column, phases: Column) -> Column:
    """Return the time at which a source's cumulative demand reaches `share` (> 0) by solving that phase's quadratic."""
    phase = F.element_at(F.filter(phases, lambda p: p["met"] < share), -1)
    remaining_share = share - phase["met"]
    final_rate = F.sqrt(
        F.greatest(
            phase["rate"] * phase["rate"] + 2 * phase["growth"] * remaining_share,
            F.lit(0.0),
        )
    )
    return phase["start"] + F.least(
        2 * remaining_share / (phase["rate"] + final_rate), phase["length"]
    )
