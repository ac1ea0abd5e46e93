"""Read nested submissions from landed feed pages.

An extract is one paginated pull of the feed: pages 0, 1, ... followed by an empty array. Each landed page is a row
with ``extract_id``, ``page_number``, ``fetched_at`` and ``body``.
"""

from __future__ import annotations

import logging
import operator
import re
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveymart.functions.dates import leading_date
from surveymart.operators.distinct import deduplicate_by_key
from surveymart.operators.joins import skew_safe_join
from surveymart.schemas import (
    DATE,
    INT,
    LONG,
    QUARANTINED_PAGES,
    TIMESTAMP,
    Table,
    struct,
)
from surveymart.sizing import has_small_inputs, repartition_by_cores
from surveymart.sources.page_json import (
    PLAIN_VALUE,
    is_end_page,
    may_contain,
    page_summary,
    parse_submissions,
)
from surveymart.storage.scratch import materialize, materialize_and_measure
from surveymart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

PAGE_KEY = ("extract_id", "page_number")
_FETCH_KEY = [*PAGE_KEY, "fetched_at"]

# Summary statistics for every readable page processed so far. Unreadable pages go to the quarantine table instead.
PAGE_INDEX = Table(
    "page_index",
    struct(
        extract_id=LONG,
        page_number=INT,
        fetched_at=TIMESTAMP,
        records=INT,
        latest_response=DATE,
    ),
)


class UnreadableFeedError(RuntimeError):
    """Raised when pages have landed but none can be parsed, which indicates a failed feed rather than an empty one."""


@dataclass(frozen=True)
class FeedRequest:
    """Filters that select which submissions to extract. Omitted filters are not applied.

    ``after`` is an inclusive lower bound on the response date, in ``yyyy-MM-dd`` format. Set ``must_be_readable`` for
    jobs that must fail when every page is unreadable instead of treating the feed as empty.
    """

    pulse_id: str | None = None
    pulse_window_id: str | None = None
    after: str | None = None
    must_be_readable: bool = field(default=False, compare=False)

    def parameters(self) -> dict[str, str]:
        """Return the request as query parameters for the live feed."""
        values = {
            "pulse_id": self.pulse_id,
            "pulse_window_id": self.pulse_window_id,
            "after": self.after,
        }
        return {name: str(value) for name, value in values.items() if value is not None}

    def matches(self) -> Column:
        """Return the request as a filter condition on landed submissions."""
        condition = (
            F.lit(True)
            if self.after is None
            else self._is_late_enough(F.col("responded_at"))
        )
        for name, requested_id in self._ids().items():
            condition &= F.col(name) == requested_id
        return condition

    def may_match_page(self) -> Column:
        """Return a cheap prefilter on ``body`` that never excludes a page with a matching submission."""
        condition = (
            F.lit(True)
            if self.after is None
            else may_contain("body", "responded_at", self._is_late_enough)
        )
        for name, requested_id in self._ids().items():
            condition &= may_contain(
                "body", name, F.lit(re.match(PLAIN_VALUE, requested_id)[0]).eqNullSafe
            )
        return condition

    def _ids(self) -> dict[str, str]:
        return {
            name: value for name, value in self.parameters().items() if name != "after"
        }

    def _is_late_enough(self, responded_at: Column) -> Column:
        return leading_date(responded_at) >= F.lit(self.after).cast("date")


def read_page_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read pages stored as ``<directory>/<extract_id>/<page_number>.json``."""
    path = F.col("_metadata.file_path")
    path_pattern = r"/([0-9]+)/([0-9]+)\.json\z"
    invalid_path_error = F.raise_error(
        F.concat(F.lit("expected <extract_id>/<page_number>.json but found "), path)
    )
    return spark.read.text(
        directory, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    ).select(
        F.when(
            path.rlike(path_pattern),
            F.regexp_extract(path, path_pattern, 1).cast("bigint"),
        )
        .otherwise(invalid_path_error)
        .alias("extract_id"),
        F.regexp_extract(path, path_pattern, 2).try_cast("int").alias("page_number"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.col("value").alias("body"),
    )


def select_latest_pages(
    pages: DataFrame, listing: DataFrame, wanted: Column
) -> DataFrame:
    """Return the latest fetch of each page that satisfies ``wanted``.

    Deduplication shuffles only the bodies of duplicated pages, and a ``fetched_at`` filter prunes older fetches.

    Args:
        listing: One row per page with its key, its number of ``copies`` and the earliest ``fetched_at``.
        wanted: A filter condition on the listing. Must never evaluate to null.
    """
    is_unique = F.col("wanted") & (F.col("copies") == 1)
    is_duplicated = F.col("wanted") & (F.col("copies") > 1)
    listing, metrics = materialize_and_measure(
        listing.select(*_FETCH_KEY, "copies", wanted.alias("wanted")),
        "listing",
        mostly_single=F.count_if(is_unique) > F.count_if(~is_unique),
        single_from=F.min(F.when(is_unique, F.col("fetched_at"))).cast("string"),
        repeated_from=F.min(F.when(is_duplicated, F.col("fetched_at"))).cast("string"),
    )

    def filter_pages(since: str | None, how: str, condition: Column) -> DataFrame:
        recent = pages.filter(F.col("fetched_at") >= F.lit(since).cast(TIMESTAMP))
        return skew_safe_join(
            recent,
            listing.filter(condition).select(*PAGE_KEY),
            {key: key for key in PAGE_KEY},
            how,
        )

    # Join against the smaller key set (pages to include or to exclude), since it is more likely to be broadcast.
    how, condition = (
        ("left_anti", ~is_unique)
        if metrics["mostly_single"]
        else ("left_semi", is_unique)
    )
    selected = filter_pages(metrics["single_from"], how, condition)
    if metrics["repeated_from"]:
        duplicates = filter_pages(metrics["repeated_from"], "left_semi", is_duplicated)
        selected = selected.union(
            deduplicate_by_key(duplicates, PAGE_KEY, ["fetched_at"], last=True)
        )
    return _repartition_if_small(selected, pages)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages, keeping the latest fetch of each."""
    return select_latest_pages(pages, list_pages(pages), F.lit(True))


def list_pages(pages: DataFrame, **flags: Column) -> DataFrame:
    """Build a listing for ``select_latest_pages``. Each flag is true if it holds for any fetch of the page."""
    aggs = [
        F.bool_or(F.coalesce(flag, F.lit(False))).alias(name)
        for name, flag in flags.items()
    ]
    return pages.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("copies"), F.min("fetched_at").alias("fetched_at"), *aggs
    )


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode readable pages into one row per nested submission, with its page key, fetch time and record index."""
    page_columns = [*PAGE_KEY, "fetched_at"]
    records = pages.select(
        *page_columns,
        F.posexplode(parse_submissions("body")).alias("record_index", "submission"),
    )
    return records.select(*page_columns, "record_index", "submission.*")


def read_submissions(pages: DataFrame, *requests: FeedRequest) -> DataFrame:
    """Read the submissions before each extract's end page that match any request, or all if no request is given.

    A regex prefilter avoids parsing pages that cannot contain a match.
    """
    requests = requests or (FeedRequest(),)
    may_match = reduce(operator.or_, map(FeedRequest.may_match_page, requests))
    listing = materialize(
        list_pages(pages, is_end=is_end_page("body"), may_match=may_match), "listing"
    )
    return explode_pages(_get_candidate_pages(pages, listing)).filter(
        reduce(operator.or_, map(FeedRequest.matches, requests))
    )


def extract_pages(
    warehouse: Warehouse, pages: DataFrame, request: FeedRequest = FeedRequest()
) -> DataFrame:
    """Extract the requested submissions from landed pages, quarantining unreadable pages.

    Each page is classified once, by the first run that processes it. Later runs use the page index to parse only new
    pages and pages with a response on or after the request's date.
    """
    index_new_pages(warehouse, pages)
    indexed = pages.select(*_FETCH_KEY).join(
        warehouse.read(PAGE_INDEX), _FETCH_KEY, "left"
    )
    if (
        request.must_be_readable
        and indexed.agg(F.bool_and(F.isnull("records"))).first()[0]
    ):
        raise UnreadableFeedError("none of the landed pages is an array of submissions")
    may_match = (
        F.col("latest_response") >= F.lit(request.after).cast(DATE)
        if request.after
        else F.col("records") > 0
    )
    listing = list_pages(indexed, is_end=F.col("records") == 0, may_match=may_match)
    candidates = _get_candidate_pages(pages, listing).filter(
        replace(request, after=None).may_match_page()
    )
    return explode_pages(candidates).filter(request.matches())


def index_new_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Add each unprocessed page to the page index, or quarantine it if it is not a JSON array of objects."""
    seen = (
        warehouse.read(PAGE_INDEX)
        .select(*_FETCH_KEY)
        .union(warehouse.read(QUARANTINED_PAGES).select(*_FETCH_KEY))
    )
    if warehouse.parts(PAGE_INDEX) or warehouse.parts(QUARANTINED_PAGES):
        flagged = pages.select(*_FETCH_KEY).join(
            seen.withColumn("known", F.lit(True)), _FETCH_KEY, "left"
        )
        new_pages = select_latest_pages(
            pages, list_pages(flagged, is_new=F.isnull("known")), F.col("is_new")
        )
    else:
        new_pages = _repartition_if_small(pages, pages)
    is_readable = F.isnotnull("records")
    # Avoid an anti join: the optimizer would push it below the parse, where it would shuffle the page bodies.
    classified = (
        new_pages.select("*", F.inline(F.array(page_summary("body"))))
        .withColumns(
            {"readable": is_readable, "body": F.when(~is_readable, F.col("body"))}
        )
        .distinct()
        .join(seen.withColumn("known", F.lit(True)), _FETCH_KEY, "left")
        .filter(F.isnull("known"))
        .drop("known")
    )
    indexed, quarantined = warehouse.write_split(
        classified, "readable", PAGE_INDEX, QUARANTINED_PAGES
    )
    warehouse.commit(add=[indexed, quarantined])
    if quarantined.rows:
        log.warning("%d unreadable pages were quarantined", quarantined.rows)


def _get_candidate_pages(pages: DataFrame, listing: DataFrame) -> DataFrame:
    """Return pages that may match and precede their extract's first empty page.

    Missing or unreadable pages do not end an extract.
    """
    end_pages = (
        listing.filter("is_end")
        .groupBy("extract_id")
        .agg(F.min("page_number").alias("end_page"))
    )
    listing = skew_safe_join(
        listing, end_pages, {"extract_id": "extract_id"}, "left", key_source=pages
    )
    is_before_end = F.isnull("end_page") | (F.col("page_number") < F.col("end_page"))
    return select_latest_pages(pages, listing, F.col("may_match") & is_before_end)


def _repartition_if_small(selected: DataFrame, pages: DataFrame) -> DataFrame:
    return (
        repartition_by_cores(selected, *PAGE_KEY)
        if has_small_inputs(pages)
        else selected
    )
