"""Quarantine unreadable documents. Skipping them silently would make the audit under-report findings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from grantlens.errors import UnreadableDocumentsError
from grantlens.operators.documents import get_rejections
from grantlens.storage.store import Store

QUARANTINE = "quarantine"
CRAWL_QUARANTINE = "crawl_quarantine"

logger = logging.getLogger(__name__)


def quarantine(store: Store, *parsed: DataFrame) -> None:
    """Store the unreadable documents in `parsed` with their rejection reasons and raw text, and warn if any exist."""
    store.replace(QUARANTINE, get_rejections(*parsed).hint("rebalance"))
    if not store.read(QUARANTINE).isEmpty():
        logger.warning(
            "Some documents are unreadable and were not audited; see %s",
            store.path(QUARANTINE),
        )


def require_readable(*parsed: DataFrame) -> None:
    """Raise `UnreadableDocumentsError` if any document in `parsed` is unreadable."""
    rejected = get_rejections(*parsed)
    example = rejected.first()
    if example:
        location = f"{example.table_name} {example.row_key}"
        raise UnreadableDocumentsError(
            f"Unreadable documents: {rejected.count()}. In {location}, {example.reason}"
        )
