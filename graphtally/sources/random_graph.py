"""Generate Erdős–Rényi G(n, p) random graphs in time linear in the output size.

One Bernoulli trial per vertex pair would take quadratic time. Instead, pairs are sampled by a Poisson process with
rate ``-ln(1 - p)``, and a pair is an edge if it is sampled at least once, which happens with probability exactly ``p``.

The vertices are arranged in a ring, and each owns its pairs with the next half of the ring. These pairs are split into
equal-width cells with a small expected number of samples, so the work per row is small and evenly balanced.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtally.functions.draws import random_hash, random_uniform
from graphtally.runtime.sizing import estimate_task_count

DEFAULT_VERTICES = 30
DEFAULT_PROBABILITY = 0.15
SAMPLES_PER_CELL = 8
_COUNT_DRAW, _SPOT_DRAW, _DELAY_DRAW = range(3)


def probability_for_default_degree(n: int) -> float:
    """Return the edge probability that gives ``n`` vertices the mean degree of the default graph, 4.35."""
    return min(1.0, DEFAULT_PROBABILITY * (DEFAULT_VERTICES - 1) / max(1, n - 1))


def _poisson_inverse_cdf(mean: float, uniform: Column) -> Column:
    """Evaluate the Poisson inverse CDF at ``uniform``, truncating the tail at the resolution of a 53-bit value."""
    count, pmf = 0, math.exp(-mean)
    cdf = pmf
    case_expr = F.when(uniform < cdf, 0)
    while count < mean or pmf > 2.0**-54:
        count += 1
        pmf *= mean / count
        cdf += pmf
        case_expr = case_expr.when(uniform < cdf, count)
    return case_expr.otherwise(count)


def random_graph(
    spark: SparkSession,
    n: int = DEFAULT_VERTICES,
    p: float = DEFAULT_PROBABILITY,
    seed: int = 42,
) -> DataFrame:
    """Generate ``src, dst, delay`` edges on vertices ``0..n-1``, with ``src < dst`` and delay uniform in ``1..n // 2``.

    The result is deterministic for a given ``n``, ``p`` and ``seed``.
    """
    if n < 0 or not 0 <= p <= 1:
        raise ValueError("n must not be negative, and p must lie between 0 and 1")
    half_n = max(1, n // 2)
    rate = math.inf if p == 1 else -math.log1p(-p)
    cells_per_vertex = (
        0 if n < 2 else math.ceil(min(half_n, rate * half_n / SAMPLES_PER_CELL))
    )
    cell_width = -(-half_n // max(1, cells_per_vertex))

    num_cells = n * cells_per_vertex
    cell_id = F.col("id")
    cells_df = spark.range(
        0, num_cells, 1, estimate_task_count(spark, num_cells * SAMPLES_PER_CELL)
    )
    if p == 1:
        samples_df = cells_df.withColumn("spot", F.lit(0))
    else:
        offsets = F.transform(
            F.sequence(F.lit(1), "darts"),
            lambda i: F.pmod(
                random_hash(seed, _SPOT_DRAW, cell_id, i), F.lit(cell_width)
            ),
        )
        samples_df = (
            cells_df.withColumn("uniform", random_uniform(seed, _COUNT_DRAW, cell_id))
            .withColumn(
                "darts", _poisson_inverse_cdf(rate * cell_width, F.col("uniform"))
            )
            .withColumn(
                "spot", F.explode(F.when(F.col("darts") > 0, F.array_distinct(offsets)))
            )
        )

    pairs_df = samples_df.selectExpr(
        f"id % {n}L AS owner", f"(id DIV {n}L) * {cell_width}L + spot + 1 AS ahead"
    ).filter(
        # For even n, opposite vertices would both generate the same pair, so assign it to the lower id.
        f"2 * ahead < {n}L OR (2 * ahead = {n}L AND owner < ahead)"
    )
    neighbor = (F.col("owner") + F.col("ahead")) % n
    return pairs_df.select(
        F.least("owner", neighbor).alias("src"),
        F.greatest("owner", neighbor).alias("dst"),
    ).withColumn(
        "delay",
        1
        + F.pmod(
            random_hash(seed, _DELAY_DRAW, F.col("src"), F.col("dst")), F.lit(half_n)
        ),
    )
