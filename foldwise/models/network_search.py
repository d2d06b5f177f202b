"""Training the small networks of many problems and settings, with every epoch spread over tasks.

The state of each stack's ``Training`` is a row of a stored table. In a leg, that row is copied to *teams* of its workers,
each of which steps together in a task. Their sums are merged in a tree, and the task at the root writes the new state.
A team with small batches cannot fill a step, so several then form a *crew*, as far as that leaves no core idle.
"""

import itertools
import logging
import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.arrays import to_table
from foldwise.models.mlp import CASES_PER_WORKER, Training
from foldwise.models.pattern_search import PatternSearch, TrialBatch
from foldwise.operators.partials import (
    FAN_IN,
    PARTIAL_SCHEMA,
    add,
    merge_level,
    partial_row,
)
from foldwise.operators.patterns import PatternCounts, map_problems
from foldwise.runtime import materialise, freeze_worker_gc, get_parallelism

log = logging.getLogger(__name__)

# A team has up to FAN_IN workers, and more only where a stack would have more than this many teams.
MAX_WORKER_GROUPS = 4096

STATE_SCHEMA = "workers bigint, abreast bigint, state binary"


def _serialise_training(
    problem: str, trials: TrialBatch, training: Training
) -> tuple[int, int, bytes]:
    """The workers of a training's next leg, which are none once it has ended, how many fill a step, and its state."""
    workers = training.workers if training.active else 0
    return workers, training.abreast, cloudpickle.dumps((problem, trials, training))


def _replicate_states(going: DataFrame, teams: int, most: int) -> DataFrame:
    """A copy of each state for each of its ``crews``: up to ``most`` teams, whose workers fill steps of two sizes."""
    own_teams = f"least(workers, {teams})"
    size = f"least({most}, greatest(1, 2 * abreast * {own_teams} div workers))"
    counted = going.selectExpr(
        "key", "workers", "state", f"ceil({own_teams} / {size}) AS crews"
    )
    return counted.selectExpr("*", "explode(sequence(0L, crews - 1)) AS crew")


def _run_worker_groups(batches, teams: int, added_up: bool):
    """A partial for each worker, or for each team if they are ``added_up``. Only the first carries the state on."""
    freeze_worker_gc()
    for row in (
        batch.slice(at, 1).to_pylist()[0]
        for batch in batches
        for at in range(len(batch))
    ):
        key, workers, state, crews, crew = row.values()
        members = [
            range(team, workers, teams)
            for team in range(crew, min(workers, teams), crews)
        ]
        all_legs = pickle.loads(state)[-1].descend_together(
            list(itertools.chain(*members))
        )
        for own in members:
            legs = itertools.islice(all_legs, len(own))
            for slot, sums in zip(own, [reduce(add, legs)] if added_up else legs):
                yield partial_row(key, slot, (b"" if slot else state, sums))


def _finish_round(partials):
    state, sums = reduce(
        add,
        (pickle.loads(cell.as_buffer()) for cell in partials.sort_by("slot")["state"]),
    )
    problem, trials, training = pickle.loads(state)
    training.finish_leg(*sums)
    workers, abreast, state = _serialise_training(problem, trials, training)
    return pa.table(
        {
            "key": partials["key"][:1],
            "workers": [workers],
            "abreast": [abreast],
            "state": [state],
        }
    )


@dataclass(frozen=True)
class NetworkSearch(PatternSearch):
    """The search for ``MLP``. An epoch has a worker for every ``worker_cases`` cases, and at least two."""

    worker_cases: int = CASES_PER_WORKER

    def _fit(self, work: DataFrame, plan: Callable) -> DataFrame:
        domain = self.domain
        family = self.family
        worker_cases = self.worker_cases

        def start(row: dict, counts: PatternCounts):
            for trials in plan(row, counts):
                training = family.fit(
                    domain, trials.counts.fit, trials.distinct, worker_cases
                )
                yield _serialise_training(row["problem"], trials, training)

        started = map_problems(work, domain, start, STATE_SCHEMA)
        keyed = started.select(
            F.monotonically_increasing_id().alias("key"), "workers", "abreast", "state"
        )
        legs = [materialise(keyed)]
        cores = work.sparkSession.sparkContext.defaultParallelism
        while (
            load := legs[-1]
            .selectExpr("count_if(workers > 0) AS stacks", "max(workers) AS widest")
            .first()
        ).stacks:
            slots = min(math.ceil(load.widest / FAN_IN), MAX_WORKER_GROUPS)
            teams = max(slots, 2)
            log.info(
                "Leg %d has %d stacks of up to %d workers",
                len(legs),
                load.stacks,
                load.widest,
            )
            copies = _replicate_states(
                legs[-1].where("workers > 0"),
                teams,
                most=max(1, load.stacks * teams // (4 * cores)),
            )
            spread = copies.repartition(
                min(load.stacks * teams, get_parallelism(work.sparkSession))
            )
            # Where the tree has several levels, a team's sum is a merge of its lowest one.
            partials = spread.mapInArrow(
                partial(_run_worker_groups, teams=teams, added_up=slots > 1),
                PARTIAL_SCHEMA,
            )
            while (slots := math.ceil(slots / FAN_IN)) > 1:
                partials = merge_level(partials, slots, add)
            finished = partials.groupBy("key").applyInArrow(
                _finish_round, f"key bigint, {STATE_SCHEMA}"
            )
            legs.append(materialise(finished))
        return self._results(reduce(DataFrame.union, legs).where("workers = 0"))

    def _results(self, ended: DataFrame) -> DataFrame:
        struct = StructType.fromDDL(f"problem string, {self._schema}")
        threshold = self.family.threshold
        schema = to_arrow_schema(struct)

        def report(batches):
            for cell in (cell for batch in batches for cell in batch["state"]):
                problem, trials, training = pickle.loads(cell.as_buffer())
                rows = (
                    (problem, *row)
                    for row in trials.rows(training.results(), threshold)
                )
                yield from to_table(rows, schema).to_batches()

        return ended.coalesce(get_parallelism(ended.sparkSession)).mapInArrow(
            report, struct
        )
