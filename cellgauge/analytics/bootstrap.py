"""Bootstrap confidence interval for the lift in average order value (AOV).

AOV is a ratio of two sums over the same buyers, so it has no simple standard error.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, to_json

from cellgauge.analytics.experiments import (
    ARM_KEYS,
    get_arm_members,
    join_test_and_control,
)
from cellgauge.operators.audience import CELL_KEYS
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.metrics import measure_members
from cellgauge.operators.settings import PROMO_PERIOD
from cellgauge.runtime import broadcast_if_small, materialize, repartition_by_keys
from cellgauge.sources.warehouse import Warehouse

MIN_BUYERS = 5
OUTCOMES_PER_BLOCK = 1000


def aov_lift(
    audiences: DataFrame,
    campaigns: Campaigns,
    warehouse: Warehouse,
    seed: int = 0,
    replicates: int = 2000,
    outcomes_per_block: int = OUTCOMES_PER_BLOCK,
) -> DataFrame:
    """Compute test minus control order value per box for each test cell, with a 95% percentile bootstrap interval.

    Only promo-period buyers are included, and each arm needs at least `MIN_BUYERS`. The interval is
    deterministic for a given seed, regardless of input partitioning.
    """
    members = get_arm_members(audiences, campaigns)
    member_metrics = measure_members(
        members, campaigns, warehouse, ["total_boxes_ordered", "gov"], PROMO_PERIOD
    )
    # Buyers with the same spend and box count are interchangeable, so aggregate them into frequency counts.
    outcomes = materialize(
        member_metrics.where("total_boxes_ordered > 0")
        .groupBy(
            *ARM_KEYS,
            expr("DOUBLE(gov * 100) AS cents"),
            expr("total_boxes_ordered AS boxes"),
        )
        .agg(count("*").alias("buyers"))
        .withColumn("arm", to_json(struct(*ARM_KEYS))),
        "outcomes",
    )
    arm_stats = broadcast_if_small(
        outcomes.groupBy("arm", *ARM_KEYS)
        .agg(
            expr("sum(buyers) AS n"),
            expr("sum(cents * buyers) / sum(boxes * buyers) / 100 AS observed"),
            expr(f"ceil(count(*) / {outcomes_per_block}) AS blocks"),
        )
        .where(col("n") >= MIN_BUYERS)
    )
    outcomes_by_block = outcomes.join(
        arm_stats.select("arm", "blocks"), "arm"
    ).selectExpr(
        "arm",
        "pmod(xxhash64(cents, boxes), blocks) AS block",
        "cents",
        "boxes",
        "buyers",
    )
    resampled_aov = (
        _resample_blocks(outcomes_by_block, seed, replicates)
        .groupBy("arm", "replicate")
        .agg(expr("sum(cents) / sum(boxes) / 100 AS redrawn"))
        .join(arm_stats, "arm")
        .drop("arm", "blocks")
    )
    return (
        join_test_and_control(resampled_aov, "replicate")
        .groupBy(
            *CELL_KEYS,
            expr("test.n AS test_buyers"),
            expr("control.n AS control_buyers"),
            expr("test.observed - control.observed AS aov_lift"),
        )
        .agg(
            expr(
                "percentile(test.redrawn - control.redrawn, array(0.025, 0.975)) AS bounds"
            )
        )
        .selectExpr("* EXCEPT (bounds)", "bounds[0] AS ci_low", "bounds[1] AS ci_high")
    )


def _resample_blocks(
    outcomes_by_block: DataFrame, seed: int, replicates: int
) -> DataFrame:
    """Resample each arm's buyers with replacement and return totals per block and replicate.

    Draws are first allocated across an arm's blocks, then sampled within each block. The result is exactly
    multinomial, unlike Poisson weights in small arms, and no task holds more than one block at a time.
    """

    def make_rng(arm: str, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng(
            [seed % 2**64, zlib.crc32(arm.encode()), *stream_ids]
        )

    def allocate_draws(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        buyer_counts = blocks["buyers"].to_numpy()
        draws = make_rng(key[0], 0).multinomial(
            buyer_counts.sum(), buyer_counts / buyer_counts.sum(), size=replicates
        )
        return blocks[["arm", "block"]].assign(draws=list(draws.T))

    def sample_block(
        key: tuple, outcomes: pd.DataFrame, allocation: pd.DataFrame
    ) -> pd.DataFrame:
        outcomes = outcomes.sort_values(["cents", "boxes"])
        buyer_counts = outcomes["buyers"].to_numpy()
        sample_counts = make_rng(key[0], 1, key[1]).multinomial(
            allocation["draws"].iloc[0], buyer_counts / buyer_counts.sum()
        )
        totals = {
            name: sample_counts @ outcomes[name].to_numpy()
            for name in ("cents", "boxes")
        }
        return pd.DataFrame(
            {"arm": key[0], "replicate": np.arange(replicates), **totals}
        )

    block_sizes = outcomes_by_block.groupBy("arm", "block").agg(
        F.sum("buyers").alias("buyers")
    )
    allocations = block_sizes.groupBy("arm").applyInPandas(
        allocate_draws, "arm string, block long, draws array<long>"
    )
    cogrouped = (
        repartition_by_keys(outcomes_by_block, "arm", "block")
        .groupBy("arm", "block")
        .cogroup(allocations.groupBy("arm", "block"))
    )
    return cogrouped.applyInPandas(
        sample_block, "arm string, replicate long, cents double, boxes long"
    )
