"""Registry of named queries for the CLI. Each query takes a SparkSession and the location of the tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from surveymart.analytics import queries as analytics
from surveymart.audits import queries as audits
from surveymart.jobs import queries as jobs
from surveymart.plans import queries as plans
from surveymart.reports import queries as reports
from surveymart.sources import queries as sources
from surveymart.streaming import queries as streaming

QUERIES: Mapping[str, Callable[..., DataFrame]] = {
    name: member
    for module in (jobs, streaming, sources, audits, reports, analytics, plans)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
