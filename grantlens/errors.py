"""Exceptions that jobs report with a user-facing message instead of a Spark stack trace."""


class AuditError(Exception):
    """Base class for all errors explicitly raised by this package."""


class InputError(AuditError):
    """A table is missing, lacks a column or cannot be read."""


class NoImportError(AuditError):
    """No completed import identifies the account to audit."""


class UnreadableDocumentsError(AuditError):
    """Malformed policy or share list JSON was found in strict mode."""


class ConcurrentUpdateError(AuditError):
    """Another run published to the same output directory first."""
