"""Implicit-feedback alternating least squares (ALS) that trains several segments in one query plan.

Each step solves the factors of one side (customers or products) with the other side's factors fixed. Interaction
histories are partitioned into blocks of bounded size, and each block is solved exactly by one task. A join computes
once which blocks need which factors. Tasks then batch their results into one message (``parcels``) per destination
block, so a step is a single shuffle of few rows. Partial Gram matrices can be sent in the same shuffle, which lets
several steps run as one Spark job. A history too long for one block, such as a best seller's, is split into pieces
that are partially aggregated by several tasks.

Spark ML implements the same model, but solves a full system for every entity, however short its history. With hundreds
of factors and a few purchases per customer, that dominates its runtime; see ``normal_equations``.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate, batched
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.models.best_products import SEGMENTS_AT_ONCE, gram_matrices
from clientela.models.normal_equations import (
    HISTORIES,
    ROUTES,
    SOLVED,
    Grams,
    add_grams,
    as_one_row,
    packed,
    solve_block,
    solve_pieces,
    unpacked,
)
from clientela.operators.joins import skew_join
from clientela.session import run_concurrently, tuned
from clientela.sources.control import collect_bounded, literal_table
from clientela.sources.workspace import StagingArea

# Approximate bounds on the number of factor values a block references (interactions times factors).
_LEAST_BLOCK_NUMBERS = 500_000
_MOST_BLOCK_NUMBERS = 40_000_000

# Partial Gram matrices are summed on the executors until at most this many remain per segment.
_GRAM_PARTITIONS = 4

# Maximum blocks per segment for which each block sends its partial Gram matrix to every block of the other side.
_MAX_RELAY_BLOCKS = 64

# A job retains all its shuffle files until it ends, so limit the number of iterations per job.
_ITERATIONS_PER_JOB = 2

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Factor messages are large rows, so use small batches.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Factors don't benefit from compression or dictionary encoding, and are never filtered on, so need no statistics.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "4",
}


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. The defaults are tuned for the full catalog."""

    factors: int = 304
    iterations: int = 46
    regularization: float = 0.0618
    alpha: float = 49.153

    def __post_init__(self) -> None:
        if (
            min(self.factors, self.iterations, self.regularization) <= 0
            or self.alpha < 0
        ):
            raise ValueError(
                "factors, iterations and regularization must be positive, and alpha not negative"
            )


@dataclass(frozen=True)
class Factors:
    """Latent factors as ``rows`` of ``segment``, ``number`` and packed ``factors``, with a Gram matrix per segment.

    Between steps, some or all factors are held in ``parcels`` instead: messages addressed to a ``block`` of the other
    side. If ``grams`` is None, ``parcels`` also carries the partial Gram matrices and may not be materialized yet.
    """

    rows: DataFrame | None
    grams: Grams | None
    parcels: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build from a materialized DataFrame whose ``factors`` column holds arrays."""
        return cls(
            df.withColumn("factors", F.arrow_udf(packed, "binary")("factors")),
            gram_matrices(df),
        )

    def arrays(self) -> DataFrame:
        """Return the rows with ``factors`` unpacked into arrays."""
        return self.rows.withColumn(
            "factors", F.arrow_udf(unpacked, "array<float>")("factors")
        )

    def stored(self, staging: StagingArea) -> Self:
        """Run any pending lazy steps as one job and return the factors materialized in ``staging``."""
        if self.grams is not None:
            return self
        with tuned(self.parcels.sparkSession, _SMALL_BATCH_CONF):
            return replace(
                self, parcels=staging.keep(self.parcels, options=_PLAIN_PARQUET_OPTIONS)
            )


def compute_block_size(interactions: int, factors: int, cores: int) -> int:
    """Return the interactions per block: an even split across cores, clamped to limit task overhead and memory use."""
    values_per_block = min(
        max(interactions * factors / cores, _LEAST_BLOCK_NUMBERS), _MOST_BLOCK_NUMBERS
    )
    return math.ceil(values_per_block / factors)


class InteractionBlocks:
    """One side's interactions, partitioned into blocks once and then solved against any factors of the other side.

    ``interactions`` has a positive ``weight`` per ``segment``, entity ``number`` and ``other`` entity, and is scanned
    twice. Each block holds about ``size`` interactions; the block size does not affect the result.
    """

    def __init__(
        self,
        interactions: DataFrame,
        settings: AlsSettings,
        staging: StagingArea,
        size: int | None = None,
    ) -> None:
        spark = interactions.sparkSession
        entity_keys = ["segment", "number"]
        lengths = staging.keep(
            interactions.groupBy(entity_keys).agg(F.count("*").alias("length"))
        )
        totals = lengths.groupBy("segment").agg(
            *alias_columns(total=F.sum("length"), longest=F.max("length"))
        )
        segments = collect_bounded(totals, SEGMENTS_AT_ONCE, "segments")
        total = sum(segment.total for segment in segments)
        cores = spark.sparkContext.defaultParallelism
        self._size = size or compute_block_size(total, settings.factors, cores)
        self._has_pieces = any(segment.longest > self._size for segment in segments)
        self._regularization = settings.regularization

        # Tasks are scheduled in block order, so put the smallest blocks last to fill idle cores.
        segments.sort(
            key=lambda segment: (
                -segment.total / math.ceil(segment.total / self._size),
                segment.segment,
            )
        )
        block_counts = [math.ceil(segment.total / self._size) for segment in segments]
        self._blocks = max(sum(block_counts), 1)
        ranges = list(
            zip(
                (row.segment for row in segments),
                block_counts,
                accumulate(block_counts),
                strict=True,
            )
        )
        self._blocks_of = {
            segment: range(end - count, end) for segment, count, end in ranges
        }
        ranges = literal_table(
            spark, ranges, "segment string, blocks int, blocks_so_far int"
        )
        salt = F.pmod(F.xxhash64("other"), F.ceil(F.col("length") / self._size))
        block_id = (
            F.col("blocks_so_far")
            - 1
            - F.pmod(F.pmod(F.xxhash64("number"), "blocks") + salt, "blocks")
        )
        joined = skew_join(
            skew_join(interactions, lengths, entity_keys, "inner"),
            ranges,
            ["segment"],
            "inner",
        )
        block_cols = alias_columns(
            block=block_id.cast("int"),
            confidence=F.col("weight") * float(settings.alpha),
        )
        self._dealt = staging.keep(
            joined.select(*entity_keys, "other", "length", *block_cols)
        )
        self._needs, self._histories = run_concurrently(
            spark,
            lambda: staging.keep(
                self._dealt.select("segment", "other", "block").distinct()
            ),
            lambda: staging.keep(
                self._row_per_block(self._dealt, HISTORIES, "histories")
            ),
        )

    def routes_to(self, other_side: Self, staging: StagingArea) -> DataFrame:
        """Build the routing table that maps each block's entities to the other side's blocks that need their factors."""
        source_blocks = (
            self._dealt.filter(F.col("length") <= self._size)
            .select("segment", "number", "block")
            .distinct()
        )
        destinations = other_side._needs.toDF("segment", "number", "destination")
        routes = skew_join(destinations, source_blocks, ["segment", "number"], "inner")
        return staging.keep(self._row_per_block(routes, ROUTES, "routes"))

    def solve(
        self, fixed: Factors, staging: StagingArea, routes: DataFrame | None = None
    ) -> Factors:
        """Solve each entity's factors given those of all its ``other`` entities, and materialize them in ``staging``.

        If ``routes`` is given, the result is only usable as input to the destination side's next step.
        """
        solver_args = {"grams": fixed.grams, "regularization": self._regularization}
        is_routed = routes is not None
        with tuned(
            self._histories.sparkSession,
            _SMALL_BATCH_CONF if fixed.parcels is not None else {},
        ):
            solved = staging.keep(
                self._step(fixed, routes), options=_PLAIN_PARQUET_OPTIONS
            )
        messages = solved.filter(F.isnotnull("block")).select(
            "segment", "block", "others", "factors"
        )
        unrouted = None if is_routed else solved
        if self._has_pieces:
            pieces = solved.filter(F.isnotnull("length")).select(
                "segment", "number", "length", "sums"
            )
            pieces = pieces.repartition("segment", "number").sortWithinPartitions(
                "segment", "number"
            )
            pieces = staging.keep(
                pieces.mapInArrow(partial(solve_pieces, **solver_args), SOLVED)
            )
            solved = solved.union(pieces)
            unrouted = pieces if is_routed else solved
        rows = (
            None
            if unrouted is None
            else unrouted.select("segment", "number", "factors").dropna()
        )
        return Factors(
            rows,
            self._grams(solved.filter(F.isnull("number"))),
            messages if is_routed else None,
        )

    def can_relay(self, other_side: Self) -> bool:
        """Return whether both sides can skip collecting Gram matrices to the driver.

        Split histories need the collected matrices, and too many blocks would exchange too many partial matrices.
        """
        too_many_blocks = any(
            len(blocks) > _MAX_RELAY_BLOCKS for blocks in self._blocks_of.values()
        )
        return not (too_many_blocks or self._has_pieces or other_side._has_pieces)

    def relay(
        self, fixed: Factors, staging: StagingArea, routes: DataFrame, other_side: Self
    ) -> Factors:
        """Like ``solve`` with ``routes``, but when possible the step stays lazy and feeds the next step's shuffle."""
        if not self.can_relay(other_side):
            return self.solve(fixed, staging, routes)
        solved = self._step(fixed, routes, other_side._blocks_of)
        return Factors(
            None, None, solved.select("segment", "block", "others", "factors", "sums")
        )

    def _step(
        self,
        fixed: Factors,
        routes: DataFrame | None,
        gram_to: dict[str, range] | None = None,
    ) -> DataFrame:
        inputs = [
            df
            for df in (fixed.parcels, self._needed(fixed), self._histories, routes)
            if df is not None
        ]
        blocks = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs
        )
        solver_args = {
            "grams": fixed.grams,
            "regularization": self._regularization,
            "longest": self._size,
        }
        block_solver = partial(
            solve_block, **solver_args, in_parcels=routes is not None, gram_to=gram_to
        )
        return blocks.repartitionById(self._blocks, "block").mapInArrow(
            block_solver, SOLVED
        )

    def _needed(self, fixed: Factors) -> DataFrame | None:
        """Return the factors that are not yet routed, as one single-entity message per block that needs them."""
        if fixed.rows is None:
            return None
        needed = skew_join(
            self._needs,
            fixed.rows.withColumnRenamed("number", "other"),
            ["segment", "other"],
            "inner",
        )
        return needed.select(
            "segment",
            "block",
            F.array(F.col("other").cast("int")).alias("others"),
            "factors",
        )

    def _row_per_block(
        self, df: DataFrame, dtype: np.dtype, output_col: str
    ) -> DataFrame:
        blocks = (
            df.select("segment", "block", *dtype.names)
            .repartitionById(self._blocks, "block")
            .groupBy("block")
        )
        schema = f"segment string, block int, {output_col} binary"
        return blocks.applyInArrow(
            lambda block: as_one_row(block, dtype, output_col), schema
        )

    def _grams(self, partials: DataFrame) -> Grams:
        max_rows = _GRAM_PARTITIONS * SEGMENTS_AT_ONCE
        partials = partials.filter(F.isnotnull("sums")).select(
            "segment", "number", "length", "sums"
        )
        if self._has_pieces or self._blocks > max_rows:
            partials = _sum_grams_per_partition(
                _sum_grams_per_partition(partials).repartition(_GRAM_PARTITIONS)
            )
        sums = defaultdict(int)
        for segment, buffer in collect_bounded(
            partials.select("segment", "sums").coalesce(1), max_rows, "Gram matrices"
        ):
            sums[segment] += np.frombuffer(buffer)
        return {
            segment: gram.reshape(math.isqrt(gram.size), -1)
            for segment, gram in sums.items()
        }


def _sum_grams_per_partition(partials: DataFrame) -> DataFrame:
    return partials.sortWithinPartitions("segment").mapInArrow(add_grams, SOLVED)


@contextmanager
def factorized(
    interactions: DataFrame,
    settings: AlsSettings,
    seed: int = 0,
    size: int | None = None,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Fit ALS and yield customer and product ``factors`` per ``segment`` and ``number``, valid until the context exits.

    ``interactions`` must be materialized, with a positive ``weight`` per ``segment``, ``customer_no`` and ``product_no``.
    Customers are solved last, so their factors are optimal for the final product factors. Results are checkpointed to
    shared storage at least every two iterations, so losing an executor costs at most two. Each checkpoint is deleted
    once the next one is written.
    """
    spark = interactions.sparkSession
    with tuned(spark, _SHUFFLE_CLEANUP_CONF), StagingArea(
        spark
    ) as staging, ExitStack() as checkpoints:

        def build_blocks(own: str, other: str) -> InteractionBlocks:
            return InteractionBlocks(
                interactions.withColumnsRenamed({own: "number", other: "other"}),
                settings,
                staging,
                size,
            )

        customer_blocks, product_blocks, customer_factors = run_concurrently(
            spark,
            partial(build_blocks, "customer_no", "product_no"),
            partial(build_blocks, "product_no", "customer_no"),
            lambda: Factors.of(
                staging.keep(initialize_factors(interactions, settings.factors, seed))
            ),
        )
        routes_to_customers, routes_to_products = run_concurrently(
            spark,
            partial(product_blocks.routes_to, customer_blocks, staging),
            partial(customer_blocks.routes_to, product_blocks, staging),
        )
        iterations_per_job = (
            _ITERATIONS_PER_JOB if product_blocks.can_relay(customer_blocks) else 1
        )
        for iterations in batched(range(settings.iterations - 1), iterations_per_job):
            with checkpoints.pop_all():
                checkpoint = checkpoints.enter_context(StagingArea(spark))
                for _ in iterations:
                    product_factors = product_blocks.relay(
                        customer_factors,
                        checkpoint,
                        routes_to_customers,
                        customer_blocks,
                    )
                    customer_factors = customer_blocks.relay(
                        product_factors, checkpoint, routes_to_products, product_blocks
                    )
                customer_factors = customer_factors.stored(checkpoint)
        with checkpoints.pop_all():
            checkpoint = checkpoints.enter_context(StagingArea(spark))
            product_factors = product_blocks.solve(customer_factors, checkpoint)
            customer_factors = customer_blocks.solve(product_factors, checkpoint)
        yield customer_factors.arrays(), product_factors.arrays()


def initialize_factors(interactions: DataFrame, factors: int, seed: int) -> DataFrame:
    """Generate a vector of roughly unit length per customer, using hashing so that retries are deterministic."""
    scale = math.sqrt(3 / factors) / 2**63
    customers = interactions.select(
        "segment", F.col("customer_no").alias("number")
    ).distinct()
    vector = F.transform(
        F.sequence(F.lit(1), F.lit(factors)),
        lambda i: F.xxhash64(F.lit(seed), "number", i) * scale,
    )
    return customers.withColumn("factors", vector.cast("array<float>"))
