"""Atomic, idempotent writes to an output folder.

Every write goes to a new numbered subfolder and is committed only once an empty marker file of the same name exists
in ``_commits``::

    latest/00000001-snapshot-0-5f0c.../part-*.parquet
    latest/00000002-upsert-1-91aa.../part-*.parquet
    latest/_commits/00000001-snapshot-0-5f0c...
    latest/_commits/00000002-upsert-1-91aa...

Readers therefore never see a partial result, and a failed run leaves the previous result in place. A job that may
retry a write after a failure passes a *step*, such as its 1-based micro-batch number. The third part of a commit name
is the latest step so far, and a retry of that step is skipped. A folder supports only one writer at a time.

Just before creating its marker, a write records its number in ``_commits/begun``. This lets a long-running job list
the markers once, and afterwards only check whether another writer has started the next commit.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from graphtally.runtime.folders import (
    ManagedFolder,
    create_file,
    exists,
    list_names,
    escape_glob,
)

# A snapshot supersedes all earlier commits. A digest compacts and supersedes the upserts since the last snapshot.
SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"
DIGEST = "digest"
_BEGUN = "begun"


@dataclass(frozen=True)
class Commit:
    """Metadata for one committed write."""

    number: int
    kind: str
    step: int
    path: str

    @property
    def files(self) -> str:
        """The commit path, glob-escaped for Spark readers."""
        return escape_glob(self.path)


class CommitFolder:
    """The commit log of the output folder at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: dict[int, ManagedFolder] = {}
        self._known: list[Commit] = []

    def current(self) -> list[Commit]:
        """Return the commits that make up the current result, oldest first."""
        if not self._known or exists(
            self.spark, self._begun(self._known[-1].number + 1)
        ):
            self._known = []
            for name in list_names(self.spark, f"{self.path}/_commits"):
                if name != _BEGUN:
                    self._learn(name)
        return list(self._known)

    def _begun(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{_BEGUN}/{commit_number}"

    def _learn(self, name: str) -> None:
        commit_number, kind, step, _ = name.split("-")
        if kind == SNAPSHOT:
            self._known.clear()
        elif kind == DIGEST:
            del self._known[1:]
        self._known.append(
            Commit(int(commit_number), kind, int(step), f"{self.path}/{name}")
        )

    def base(self) -> Commit:
        """Return the base commit of the current result."""
        commits = self.current()
        if not commits:
            raise FileNotFoundError(f"nothing has been committed at {self.path}")
        return commits[0]

    def last_step(self) -> int:
        """Return the latest committed step, or 0 if there is none."""
        return max((commit.step for commit in self.current()), default=0)

    def commit(
        self, kind: str, write_fn: Callable[[str], bool | None], step: int | None = None
    ) -> None:
        """Call ``write_fn`` on a new subfolder and commit it. Does nothing if ``step`` is the last committed step.

        ``write_fn`` may return ``False`` to indicate that there is nothing to commit.
        """
        prior_commits = self.current()
        commit_number, last_step = (
            (prior_commits[-1].number + 1, prior_commits[-1].step)
            if prior_commits
            else (0, 0)
        )
        if step is not None and step < max(1, last_step):
            raise ValueError(
                f"{self.path} is already past step {step}; has the checkpoint of its stream been lost?"
            )
        if step == last_step:
            return
        folder = ManagedFolder(
            self.spark, self.path, f"{commit_number:08d}-{kind}-{step or last_step}"
        )
        if write_fn(folder.path) is False:
            folder.remove()
            return
        if not exists(self.spark, self._begun(commit_number)):
            create_file(self.spark, self._begun(commit_number))
        folder.mark_complete(f"{self.path}/_commits")
        self._learn(folder.name)

        if kind in (SNAPSHOT, DIGEST):
            # Delete this instance's stale commits, except for the result just superseded, which may still have readers.
            for stale_number in self._written.keys() - {
                commit.number for commit in prior_commits
            }:
                self._written.pop(stale_number).remove()
        self._written[commit_number] = folder
