"""The cloud provider interface used by the crawler. Implement it with the provider's SDK."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, Protocol


class Throttled(Exception):
    """The provider rate-limited the request; retry it later."""


class AccessDenied(Exception):
    """The audit's credentials are not authorized to make the request."""


class NotFound(Exception):
    """The resource no longer exists."""


class Page(NamedTuple):
    """A page of resources as (provider type, URI) pairs, with the token for the next page, if any."""

    resources: Sequence[tuple[str, str]]
    next_token: str | None = None


class CloudApi(Protocol):
    """Read-only client for the member accounts. Each task has its own instance and queries one account at a time."""

    def list_resources(self, account_id: str, service: str, token: str | None) -> Page:
        """Return one page of an account's resources in a service, across all regions."""

    def read_document(
        self, account_id: str, service: str, provider_type: str, uri: str
    ) -> str | None:
        """Return the resource's policy or share list as JSON text, or None if it has none."""
