"""Readers for stored tables, raw text logs, JSON lines and catalog tables."""
