"""Readers for the landed message log, the store export and the catalog."""

from pointlake.sources.tables import (
    read_buckets,
    read_messages,
    read_organizations,
    read_stored_points,
    read_subscriptions,
    table_path,
)

__all__ = [
    "read_buckets",
    "read_messages",
    "read_organizations",
    "read_stored_points",
    "read_subscriptions",
    "table_path",
]
