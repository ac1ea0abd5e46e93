"""Spark pipeline that loads a paginated JSON feed of school pulse surveys into a star schema for audits and reports."""
