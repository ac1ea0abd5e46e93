"""Readers for feed pages, stored tables and user-supplied SQL models."""
