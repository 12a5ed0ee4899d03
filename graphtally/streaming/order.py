"""Detection of out-of-order rows in logs that must arrive in order."""

import logging

from pyspark.sql import SparkSession

from graphtally.errors import OutOfOrder
from graphtally.runtime.folders import create_file, list_names
from graphtally.sources.commits import SNAPSHOT, CommitFolder

log = logging.getLogger(__name__)


class LogWatermark:
    """High-water mark of the log positions processed by the completed batches of the stream at ``output``.

    A batch handler must advance it last. If ``strict``, rows too far behind it fail the stream before their batch
    writes anything. Otherwise a warning is logged, and the results may then depend on batch order.
    """

    def __init__(self, spark: SparkSession, output: str, column: str, strict: bool):
        self.commits = CommitFolder(spark, f"{output}/clock")
        self._spark = spark
        self._column = column
        self._strict = strict

    def position(self) -> int | None:
        """Return the position, or None before the first row. It is stored as a file name, so no Spark job is needed."""
        file_names = [
            name
            for commit in self.commits.current()
            for name in list_names(self._spark, commit.path)
        ]
        return int(file_names[0]) if file_names else None

    def advance(self, position: int | None, step: int) -> None:
        """Commit ``step`` and advance the watermark to at least ``position``. Do nothing if ``position`` is None."""
        if position is not None:
            previous = self.position()
            max_position = position if previous is None else max(position, previous)
            self.commits.commit(
                SNAPSHOT,
                lambda folder: create_file(self._spark, f"{folder}/{max_position}"),
                step,
            )

    def report(self, consequence: str) -> None:
        """Report late rows and their ``consequence``: raise ``OutOfOrder`` if strict, otherwise log a warning."""
        message = f"rows arrived out of {self._column} order, and {consequence}; was a delivery split over batches?"
        if self._strict:
            raise OutOfOrder(message)
        log.warning(message)
