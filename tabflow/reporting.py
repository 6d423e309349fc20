"""Job reports: counts and scores a job states while it runs."""

from __future__ import annotations

import logging

log = logging.getLogger("tabflow")


def report(job: str, **values) -> dict:
    """Log ``values`` under ``job`` and return them."""
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in values.items()))
    return values
