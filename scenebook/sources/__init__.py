"""Readers for the service's tables, feeds, stored objects and inventory reports."""
