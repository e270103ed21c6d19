"""File-based leases that limit a store to one writer at a time.

A writer creates its own lease file and then checks for others. If it finds an active lease, it
backs off and retries, so two concurrent writers cannot both succeed. The holder renews its lease
periodically; the lease of a crashed writer expires and is ignored.
"""

import logging
import random
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from py4j.protocol import Py4JJavaError

from oncoloom.sources.folders import Folder

logger = logging.getLogger(__name__)

STALE_AFTER_SECONDS = 120
_RENEWALS_PER_LEASE = 8


class StoreBusyError(RuntimeError):
    """Another job is writing to the store. Nothing was written, so the load is safe to retry."""


def _try_acquire_lease(claims: Folder, name: str) -> bool:
    claims.write(name)
    lease_mtimes = claims.modified()
    now = lease_mtimes.pop(name)
    if any(
        now - renewed_at < STALE_AFTER_SECONDS for renewed_at in lease_mtimes.values()
    ):
        claims.withdraw(name)
        return False
    return True


def _renew_lease(claims: Folder, name: str, finished: Event) -> None:
    while not finished.wait(STALE_AFTER_SECONDS / _RENEWALS_PER_LEASE):
        try:
            claims.write(name)
        except Py4JJavaError:
            logger.exception(
                "Could not renew the claim in %s; trying again", claims.uri
            )


@contextmanager
def sole_writer(claims: Folder, patience_seconds: float) -> Iterator[None]:
    """Acquire the write lease and hold it for the block. Raise ``StoreBusyError`` on timeout."""
    name = uuid.uuid4().hex
    start_time = time.monotonic()
    while not _try_acquire_lease(claims, name):
        elapsed = time.monotonic() - start_time
        if elapsed >= patience_seconds:
            raise StoreBusyError(f"Another writer holds a claim in {claims.uri}")
        time.sleep(random.uniform(0.05, min(0.2 + elapsed / 10, 10)))
    finished = Event()
    heartbeat_thread = Thread(
        target=_renew_lease, args=(claims, name, finished), daemon=True
    )
    heartbeat_thread.start()
    try:
        yield
    finally:
        finished.set()
        heartbeat_thread.join()
        claims.withdraw(name)
