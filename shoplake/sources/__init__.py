"""Typed reads of the landed shop tables, loaders and the order upsert."""
