"""Incremental updates that apply changes to stored tables without a full reload."""
