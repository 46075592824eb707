"""Gradient boosting with checkpoint and resume support.

Spark's boosted trees support neither, and their sampling depends on the cluster's partitioning.
Here each round fits one tree to the residuals, and training can be checkpointed after every block
of rounds. Each tree level takes a pass over the data, so rounds with a small learning rate, which
barely change the residuals, are trained together as one forest.

Three things make the model deterministic given the data, the settings and the seed:

- Rows are sampled by key from sorted logical partitions, whose number depends only on row count.
- Features use single precision, which masks differences caused by summation order.
- Residuals are quantized to a binary grid, so their sums are exact in any task completion order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfcast.columns import ITEM, MONTH, SHOP
from shelfcast.model.draws import ForestSampler, SingleTreeSampler, initial_rng_state
from shelfcast.model.ensembles import Ensemble
from shelfcast.model.parts import RowOrder
from shelfcast.model.trees import TreeLearner, Tree, error_curve, residuals
from shelfcast.parallel import (
    FILE_PER_TASK_CONF,
    coalesce_scan,
    run_concurrently,
    with_settings,
)
from shelfcast.settings import Boosting
from shelfcast.sources.files import Location, TemporaryFolder
from shelfcast.sources.scratch import with_shuffle_cleanup

_MIN_PART_ROWS, _MAX_PART_ROWS = 20_000, 400_000
# Round the part count up to a multiple of this so tasks divide evenly across common core counts.
_PART_MULTIPLE = 8
# Below this many pending trees, their predictions are subtracted from the stored labels on every
# pass. This is cheap and avoids writing a second copy of the parts.
_MAX_PENDING_TREES = 25


@dataclass(frozen=True)
class BoostingState:
    """Training state after a number of boosting rounds.

    Attributes:
        residuals: Stored parts of the training data, labeled with the residuals after all trees
            except the ``pending`` ones.
        train_curve: Training RMSE after each round.
        valid_curve: Validation RMSE after each round, if there is a validation set.
        pending: Trees fitted since the residuals were last written.
    """

    residuals: DataFrame | None
    trees: Ensemble = Ensemble()
    train_curve: tuple[float, ...] = ()
    valid_curve: tuple[float, ...] = ()
    pending: tuple[Tree, ...] = ()

    def rounds_due(self, boosting: Boosting) -> int:
        """Return the minimum number of rounds left to run, or 0 when training is complete."""
        last_round = boosting.max_rounds
        if boosting.patience is not None:
            last_round = min(last_round, self.best_round(boosting) + boosting.patience)
        return last_round - len(self.trees)

    def best_round(self, boosting: Boosting) -> int:
        if boosting.patience is None:
            return len(self.trees)
        return stopping_rounds(self.valid_curve, boosting.patience)[0]

    def cut(self, boosting: Boosting) -> BoostingState:
        """Truncate the trees and the validation curve at the early stopping round."""
        if boosting.patience is None:
            return self
        _, stop = stopping_rounds(self.valid_curve, boosting.patience)
        return replace(
            self, trees=self.trees[:stop], valid_curve=self.valid_curve[:stop]
        )


def stopping_rounds(errors: Sequence[float], patience: int) -> tuple[int, int]:
    """Return the best round and the round at which training stops, both 1-based."""
    best_round = 1
    for round_num, error in enumerate(errors, 1):
        if error < errors[best_round - 1]:
            best_round = round_num
        if round_num - best_round >= patience:
            return best_round, round_num
    return best_round, len(errors)


def part_count(row_count: int) -> int:
    multiples = math.ceil(row_count / _MAX_PART_ROWS / _PART_MULTIPLE)
    return min(multiples * _PART_MULTIPLE, math.ceil(row_count / _MIN_PART_ROWS))


def fixed_order(row_count: int) -> RowOrder:
    """Return the row order for seeded sampling. Rows must be unique by item, month and shop."""
    key = [col(name).cast("bigint") for name in (ITEM, MONTH, SHOP)]
    num_partitions = part_count(row_count)
    return RowOrder(
        row_count,
        num_partitions,
        pmod(xxhash64(*key), lit(num_partitions)).cast("int"),
        key,
    )


def apply_fixed_order(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by ``fixed_order`` so Spark's learners sample as ``Booster`` does."""
    order = fixed_order(row_count)
    return rows.repartitionById(order.lane_count, order.lane).sortWithinPartitions(
        *order.key
    )


def read_residuals(folder: Location) -> DataFrame:
    """Read saved residuals, preserving their parts and row order."""
    return folder.spark.read.parquet(folder.path)


@contextmanager
def in_memory(*frames: DataFrame | None) -> Iterator[None]:
    """Persist the DataFrames that are not already cached, and unpersist them on exit."""
    persisted = [df.persist() for df in frames if df is not None and not df.is_cached]
    try:
        yield
    finally:
        for df in persisted:
            df.unpersist()


@dataclass(frozen=True)
class Booster:
    """Fits the trees for one training run.

    Attributes:
        row_count: Number of training rows.
        lanes: Output of ``build_partition_index`` for the parts. Not needed once training ends.
        categories: Number of categories per feature, or 0 for a numeric feature.
        valid: Validation vectors and labels, used only for early stopping.
        thresholds: Precomputed split thresholds, keyed by group of rounds.
    """

    boosting: Boosting
    row_count: int
    lanes: DataFrame | None
    categories: tuple[int, ...]
    valid: DataFrame | None
    thresholds: Mapping[range, Sequence] = field(default_factory=dict)

    def run(
        self,
        state: BoostingState,
        folder: Location,
        save: Callable[
            [BoostingState, TemporaryFolder | None], None
        ] = lambda state, latest_dir: None,
        max_blocks: int | None = None,
        owned_dir: TemporaryFolder | None = None,
    ) -> BoostingState:
        """Train in blocks of ``save_every`` rounds, up to the group containing the stopping round.

        Once enough trees are pending, the residuals are written to a new directory in ``folder``.
        ``owned_dir``, which holds the previous residuals if this application wrote them, is removed
        only after ``save`` returns. Losing an executor therefore means re-reading part of one
        table, never refitting a tree.
        """
        num_blocks = 0
        with in_memory(self.valid):
            while state.rounds_due(self.boosting) and num_blocks != max_blocks:
                with with_settings(
                    folder.spark, FILE_PER_TASK_CONF
                ), with_shuffle_cleanup(folder.spark):
                    state, latest_dir = self._grow_block(state), owned_dir
                if not state.rounds_due(self.boosting):
                    state, latest_dir = replace(state, residuals=None, pending=()), None
                elif len(state.pending) >= _MAX_PENDING_TREES:
                    latest_dir = TemporaryFolder(folder, "residuals")
                    residuals_df = residuals(state.residuals, state.pending)
                    residuals_df.write.mode("append").parquet(latest_dir.location.path)
                    residuals_df = read_residuals(latest_dir.location)
                    state = replace(state, residuals=residuals_df, pending=())
                save(state, latest_dir)
                if owned_dir and owned_dir is not latest_dir:
                    owned_dir.remove()
                num_blocks, owned_dir = num_blocks + 1, latest_dir
        return state

    def _grow_block(self, start: BoostingState) -> BoostingState:
        boosting = self.boosting
        prior_rounds = len(start.trees)
        groups = _round_groups(boosting, prior_rounds)
        state = start
        block = ()
        while remaining := min(
            state.rounds_due(boosting), boosting.save_every - len(block)
        ):
            num_evaluated, next_groups = len(block), []
            while sum(map(len, next_groups)) < remaining:
                next_groups.append(next(groups))
            booster = self._with_thresholds(start.residuals, next_groups)
            for rounds in next_groups:
                block += booster._grow_trees(
                    start.residuals, start.pending + block, rounds
                )
            trees = state.trees + Ensemble.assemble(
                block[num_evaluated:], self.categories
            )
            prior_curve = state.valid_curve
            errors = (
                ()
                if self.valid is None
                else trees.error_curve(self.valid)[len(prior_curve) :]
            )
            state = replace(state, trees=trees, valid_curve=prior_curve + errors).cut(
                boosting
            )
            block = block[: len(state.trees) - prior_rounds]
        pending = start.pending + block
        parts_df = coalesce_scan(start.residuals, part_count(self.row_count))
        train_curve = (
            start.train_curve + error_curve(parts_df, pending)[len(start.pending) :]
        )
        return replace(state, train_curve=train_curve, pending=pending)

    def _with_thresholds(self, rows: DataFrame, groups: Sequence[range]) -> Booster:
        """Compute the groups' split thresholds concurrently, so their short jobs use all cores."""
        learners = (self._grower(rows, (), rounds) for rounds in groups)
        thresholds = run_concurrently(
            *(partial(learner.thresholds, seed) for learner, seed in learners)
        )
        return replace(self, thresholds=dict(zip(groups, thresholds, strict=True)))

    def _grow_trees(
        self, rows: DataFrame, block: Sequence[Tree], rounds: range
    ) -> tuple[Tree, ...]:
        """Fit one tree per round, all on the residuals left after the trees in ``block``."""
        learner, seed = self._grower(rows, block, rounds)
        thresholds = self.thresholds.get(rounds) or learner.thresholds(seed)
        weight = self.boosting.learning_rate if rounds.start > 1 else 1.0
        return tuple(
            Tree(root, weight) for root in learner.grow(len(rounds), seed, thresholds)
        )

    def _grower(
        self, rows: DataFrame, block: Sequence[Tree], rounds: range
    ) -> tuple[TreeLearner, int]:
        """Return the tree learner and seed for a group of rounds."""
        boosting = self.boosting
        num_partitions = part_count(self.row_count)
        seed = (boosting.seed * 1_000_003 + rounds.start) % 2**63
        fraction = boosting.row_fraction
        if len(rounds) == 1:
            sampler = SingleTreeSampler(
                fraction, boosting.seed, rounds.start, max(self.categories)
            )
        else:
            rng_states = [
                initial_rng_state(seed + i + 1) for i in range(num_partitions)
            ]
            sampler = ForestSampler(fraction, len(rounds), rng_states)
        parts_df, index_df = (
            coalesce_scan(df, num_partitions) for df in (rows, self.lanes)
        )
        return (
            TreeLearner(
                parts_df,
                index_df,
                num_partitions,
                self.categories,
                block,
                sampler,
                boosting,
            ),
            seed,
        )


def _round_groups(boosting: Boosting, prior_rounds: int) -> Iterator[range]:
    """Yield the groups of jointly fitted rounds in the block that follows ``prior_rounds``.

    Groups depend only on the settings, so validation data never influences a tree. The first
    tree has full weight and forms its own group.
    """
    first = prior_rounds + 1
    end = min(prior_rounds + boosting.save_every, boosting.max_rounds) + 1
    if first == 1:
        yield range(1, first := 2)
    for start in range(first, end, boosting.joint_rounds):
        yield range(start, min(start + boosting.joint_rounds, end))
