"""The random walk shared by all PageRank variants.

In each step a vertex distributes its score over its out-links in proportion to their weights. A dangling vertex
distributes it evenly over the *other* n - 1 vertices; this differs from the textbook rule, which includes the sender.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphtally.functions.numbers import OVERFLOW_SCALE
from graphtally.operators import walk_blocks
from graphtally.operators.links import get_valid_links
from graphtally.operators.vectors import to_probability_mass
from graphtally.runtime.scratch import ScratchTable, save
from graphtally.runtime.sizing import get_rows_per_task, estimate_task_count

_SAMPLED_LINKS_AT_LIMIT = 2000
_SAMPLED_LINKS_PER_BLOCK = 250
_BATCH_ROWS = 50_000
# Weights above this threshold are scaled down up front so that their sums cannot overflow.
_WEIGHT_RESCALE_THRESHOLD = 2.0**900

_PARTITIONED_LINKS_SCHEMA = "block INT, kind BIGINT, links BINARY"
_LINK_BLOCKS_SCHEMA = (
    "block INT, sender INT, targets BINARY, relays BOOLEAN, "
    "sources BINARY, hub_links BINARY, totals BINARY, links BINARY, receivers BINARY"
)
_VERTEX_BLOCKS_SCHEMA = (
    "block INT, n_sources BIGINT, vertices BINARY, places BINARY, hub_links BINARY"
)
_SCORE_BLOCKS_SCHEMA = "block INT, scores BINARY"
_MESSAGES_SCHEMA = "block INT, sender BIGINT, sums BINARY, from_hub DOUBLE"


@dataclass(frozen=True)
class Scores:
    """``id, dangling, score`` rows for all n vertices, with their scratch table and the totals the next step needs."""

    rows: DataFrame
    n: int
    total: float
    dangling_total: float
    saved: ScratchTable

    @classmethod
    def of(
        cls, rows: DataFrame, keep: list[str] | None = None, **metrics: str
    ) -> "Scores":
        """Materialize ``rows`` and compute their score totals. ``keep`` and ``metrics`` are passed to ``save``."""
        saved = save(
            rows,
            keep,
            total="sum(score)",
            dangling_total="sum(if(dangling, score, 0D))",
            **metrics,
        )
        return cls(
            saved.rows,
            saved.count,
            saved["total"] or 0.0,
            saved["dangling_total"] or 0.0,
            saved,
        )

    @classmethod
    def starting(
        cls, vertices: DataFrame, start: DataFrame | None = None, **metrics: str
    ) -> "Scores":
        """Return initial scores that sum to 1: proportional to ``start``, or uniform if no vertex has mass in it."""
        raw_scores = (
            None
            if start is None
            else cls.of(join_vertex_scores(vertices, start), **metrics)
        )
        if not (raw_scores and raw_scores.total):
            raw_scores = cls.of(
                (raw_scores.rows if raw_scores else vertices).withColumn(
                    "score", F.lit(1.0)
                ),
                **metrics,
            )
        total = raw_scores.total or 1.0
        normalized = raw_scores.rows.withColumn("score", F.col("score") / total)
        return replace(
            raw_scores,
            rows=normalized,
            total=1.0,
            dangling_total=raw_scores.dangling_total / total,
        )

    def dangling_share(self) -> Column:
        """Return the score a vertex receives from all other dangling vertices, computed in closed form."""
        # A scalar literal would be inlined by codegen, so every iteration would start with code that is not yet JITed.
        total = F.lit([self.dangling_total] * 2)[F.expr("int(dangling)")]
        return (total - F.expr("if(dangling, score, 0D)")) / max(1, self.n - 1)

    def received(self) -> Column:
        """Return the ``inflow`` from in-links (0 if null) plus the share from dangling vertices."""
        return F.expr("coalesce(inflow, 0D)") + self.dangling_share()


def join_vertex_scores(vertices: DataFrame, vector: DataFrame) -> DataFrame:
    """Left join the ``score`` of ``vector`` onto ``vertices``, filling missing scores with 0."""
    return vertices.join(to_probability_mass(vector), "id", "left").fillna(
        {"score": 0.0}
    )


def _sample_block_boundaries(links: DataFrame) -> np.ndarray:
    """Return sorted boundary ids that split the endpoints of ``links`` into balanced ranges, one per task.

    An id frequent enough to fill a range becomes a boundary. Boundaries come from a small sample and only affect
    where links are processed.
    """
    spark = links.sparkSession
    fraction = min(1.0, _SAMPLED_LINKS_AT_LIMIT / get_rows_per_task(spark))
    sample = save(links.select("src", "dst").sample(fraction, seed=0))
    # Serialized links take less than half the space of rows, and larger blocks shuffle fewer partial sums.
    num_blocks = estimate_task_count(spark, round(sample.count / fraction / 2))
    subsample = sample.rows.sample(
        min(1.0, num_blocks * _SAMPLED_LINKS_PER_BLOCK / max(1, sample.count)), seed=1
    )
    endpoints = np.sort(
        np.concatenate([column.to_numpy() for column in subsample.toArrow().columns])
    )
    sample.discard()
    return np.unique(endpoints[np.arange(1, num_blocks) * len(endpoints) // num_blocks])


class Walk:
    """A graph partitioned for iterative random walk steps. Its transition matrix is cached within a ``with`` block.

    The links are scanned twice in total. Vertices are range-partitioned into blocks of bounded size, one per
    partition, and the links of hubs are distributed across all blocks. Blocks exchange their target ids once during
    setup. Each step then shuffles only serialized scores and per-target partial sums, never links or ids.
    """

    def __init__(self, links: DataFrame):
        self._id_type = links.select(F.coalesce("src", "dst")).dtypes[0][1]
        needs_rescale = F.col("weight") > _WEIGHT_RESCALE_THRESHOLD
        valid_links = get_valid_links(links).select(
            *(F.col(endpoint).cast(self._id_type) for endpoint in ("src", "dst")),
            (
                F.col("weight") * F.when(needs_rescale, OVERFLOW_SCALE).otherwise(1.0)
            ).alias("weight"),
            needs_rescale.alias("huge"),
        )
        boundaries = _sample_block_boundaries(valid_links)
        self._tasks = max(2, len(boundaries) + 1)
        self._dealing = {
            "cuts": boundaries,
            "chunk_rows": 5 * get_rows_per_task(links.sparkSession),
        }

        partitioned_links = valid_links.mapInArrow(
            partial(walk_blocks.deal_links, **self._dealing), _PARTITIONED_LINKS_SCHEMA
        )
        build_block = partial(
            walk_blocks.link_block,
            cuts=boundaries,
            schema=to_arrow_schema(StructType.fromDDL(_LINK_BLOCKS_SCHEMA)),
        )
        self._links = self._by_block(
            self._per_block(partitioned_links, build_block, _LINK_BLOCKS_SCHEMA)
        )

    @cached_property
    def _numbered(self) -> ScratchTable:
        routes = self._links.groupBy("block").agg(
            F.expr(
                "sort_array(collect_list(struct(sender, targets, relays))) AS routes"
            ),
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("sources", "hub_links")
            ),
        )
        return save(
            routes.mapInArrow(walk_blocks.number_vertices, _VERTEX_BLOCKS_SCHEMA)
        )

    @cached_property
    def _vertices(self) -> DataFrame:
        return self._by_block(self._numbered.rows)

    @property
    def roles(self) -> DataFrame:
        """``id, dangling`` for each endpoint of a rankable link. A dangling vertex has in-links but no out-links."""
        return self._vertex_rows(self._vertices.select("vertices"))

    def __enter__(self) -> "Walk":
        self._links.persist()
        self._vertices.persist()
        return self

    def __exit__(self, *_) -> None:
        self._vertices.unpersist()
        self._links.unpersist()
        self._numbered.discard()

    def _by_block(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._tasks, "block")

    def _per_block(
        self, rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            self._by_block(rows)
            .groupBy("block")
            .applyInArrow(lambda block: func(block), schema)
        )

    def _with_scores(self, df: DataFrame, score_blocks: DataFrame) -> DataFrame:
        return df.join(self._by_block(score_blocks).hint("shuffle_hash"), "block")

    def _vertex_rows(self, serialized: DataFrame, *extra_fields: str) -> DataFrame:
        schema = ", ".join([f"id {self._id_type}", "dangling BOOLEAN", *extra_fields])
        return serialized.mapInArrow(
            partial(walk_blocks.vertex_rows, batch_rows=_BATCH_ROWS), schema
        )

    def pack(self, scores: Scores, personalization: Column) -> DataFrame:
        """Serialize each vertex's score and ``personalization`` probability into a ``block, scores`` row per block."""
        rows = scores.rows.select(
            "id", "dangling", "score", personalization.alias("landing")
        )
        partitioned_scores = rows.mapInArrow(
            partial(walk_blocks.deal_scores, **self._dealing), _SCORE_BLOCKS_SCHEMA
        )
        return self._per_block(
            partitioned_scores, walk_blocks.score_block, _SCORE_BLOCKS_SCHEMA
        )

    def unpack(self, score_blocks: DataFrame) -> DataFrame:
        """Deserialize ``score_blocks`` into one ``id, dangling, score, landing`` row per vertex."""
        serialized = self._with_scores(self._vertices, score_blocks).select(
            "vertices", "scores"
        )
        return self._vertex_rows(serialized, "score DOUBLE", "landing DOUBLE")

    def advance(
        self, score_blocks: DataFrame, n: int, dangling_total: float, teleport: float
    ) -> DataFrame:
        """Run one iteration on ``n`` vertices. Return each block's serialized scores, ``l1`` and ``dangling_total``."""
        matrix = self._links.where("block = sender").select(
            "block", "totals", "links", "receivers"
        )
        messages = self._by_block(
            self._with_scores(matrix, score_blocks).mapInArrow(
                walk_blocks.send, _MESSAGES_SCHEMA
            )
        )
        inboxes = messages.groupBy("block").agg(
            F.expr("sort_array(collect_list(struct(sender, sums, from_hub))) AS inbox")
        )
        block_inputs = self._with_scores(
            self._vertices.drop("vertices"), score_blocks
        ).join(inboxes.hint("shuffle_hash"), "block")
        update_scores = partial(
            walk_blocks.receive, n=n, spread=dangling_total, teleport=teleport
        )
        return block_inputs.mapInArrow(
            update_scores, f"{_SCORE_BLOCKS_SCHEMA}, l1 DOUBLE, dangling_total DOUBLE"
        )

    def step(self, scores: Scores) -> DataFrame:
        """Return the rows of ``scores`` with ``received``: each vertex's score after one step without teleportation."""
        next_blocks = self.advance(
            self.pack(scores, F.lit(0.0)), scores.n, scores.dangling_total, teleport=0.0
        )
        return scores.rows.join(
            self.unpack(next_blocks)
            .selectExpr("id", "score AS received")
            .hint("merge"),
            "id",
        )
