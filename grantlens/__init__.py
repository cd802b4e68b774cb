"""Audit who can access each resource in a cloud organization, using Spark."""

__version__ = "0.1.0"
