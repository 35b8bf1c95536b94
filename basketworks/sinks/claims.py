"""Optimistic concurrency control for writers that append to a table and coordinate only through storage.

A writer first stages its files in `_staged`, which readers ignore. It then claims the next commit ID by renaming a
manifest of those files to `_claims/<commit_id>`. Renames are atomic, so exactly one writer gets each ID and moves its
files into the table. A writer that loses the race must reread the table if its partitions overlap with the winning
commit; otherwise it retries with the next ID.

The protocol uses no locks, so there is no blocking or lease expiry. A writer that fails before claiming an ID leaves
the table unchanged. If it fails afterwards, the next writer finishes moving its files before reading the table.
"""

import uuid
from posixpath import basename, dirname, join
from typing import NamedTuple

from basketworks.sinks.folders import Folder

STAGED, CLAIMS = "_staged", "_claims"
_MANIFEST_NAME = "files"


class CommitClaim(NamedTuple):
    """The file manifest of a write attempt, with paths relative to its staging directory."""

    attempt: str
    files: list[str]

    @property
    def partitions(self) -> set[str]:
        return set(map(dirname, self.files))


class WriteAttempt:
    """A single attempt to append files. Create it before reading the table, write to `path`, then call `commit`."""

    def __init__(self, table: Folder, writer: str):
        self.table = table
        self.name = f"{writer}-{uuid.uuid4().hex}"
        self.path = f"{table.path}/{STAGED}/{self.name}"
        self.last_turn = table.n_entries(CLAIMS)
        if self.last_turn:
            self._carry_out(self._claim_of(self.last_turn))

    def commit(self) -> bool:
        """Commit the staged files, or return False if a concurrent commit wrote to any of the same partitions."""
        own_claim = CommitClaim(
            self.name, self.table.data_files(f"{STAGED}/{self.name}")
        )
        is_conflict_free = True
        while own_claim.files and is_conflict_free:
            self.last_turn += 1
            winning_claim = self._contend(self.last_turn, own_claim)
            self._carry_out(winning_claim)
            if winning_claim == own_claim:
                break
            is_conflict_free = winning_claim.partitions.isdisjoint(own_claim.partitions)
        self.table.discard(f"{STAGED}/{self.name}")
        return is_conflict_free

    def _contend(self, commit_id: int, claim: CommitClaim) -> CommitClaim:
        """Try to claim `commit_id` and return the winning claim.

        Renaming a directory onto an existing one nests it inside, so the winning manifest is never overwritten.
        """
        if not self.table.has(f"{CLAIMS}/{commit_id}"):
            pending_claim_dir = f"{STAGED}/{self.name}/_{self.name}-{commit_id}"
            self.table.write_lines(
                f"{pending_claim_dir}/{_MANIFEST_NAME}", [claim.attempt, *claim.files]
            )
            self.table.move(pending_claim_dir, f"{CLAIMS}/{commit_id}")
        return self._claim_of(commit_id)

    def _claim_of(self, commit_id: int) -> CommitClaim:
        attempt, *files = self.table.read_lines(
            f"{CLAIMS}/{commit_id}/{_MANIFEST_NAME}"
        )
        return CommitClaim(attempt, files)

    def _carry_out(self, claim: CommitClaim) -> None:
        """Move a claim's files into the table, prefixed with the attempt name. Idempotent and safe for any writer."""
        staging_dir = f"{STAGED}/{claim.attempt}"
        if self.table.has(staging_dir):
            for file in claim.files:
                self.table.move(
                    f"{staging_dir}/{file}",
                    join(dirname(file), f"{claim.attempt}-{basename(file)}"),
                )
