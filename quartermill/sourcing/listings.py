"""Extract file names and links from the publisher's directory listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
)

from quartermill.functions.web import is_successful_response, file_name, extract_origin
from quartermill.operators.ordered import OrderedGroups

# Listings reference files as relative links, plain-text tokens, or anchors whose href
# contains the data file marker.
RELATIVE_LINK = r'href="([^"?/][^"]*)"'
PLAIN_TEXT_NAME = r"(?U)(?<![\p{L}\p{N}_])(pr\.\S+)"
ANCHOR = r'(?i)<A HREF="([^"]+)">'
DATA_FILE_MARKER = "/pr/pr."

VISIT_ORDER = ("fetched_at", "page_id")


def filter_successful_visits(pages_df: DataFrame) -> DataFrame:
    """Keep the listing fetches that succeeded and have a non-null body."""
    return pages_df.filter(
        is_successful_response(col("status")) & col("body").isNotNull()
    )


def _extract_matches(pattern: str) -> Column:
    return regexp_extract_all("body", lit(pattern), 1)


def data_links(marker: str = DATA_FILE_MARKER) -> Column:
    """Return the anchor hrefs in a page's `body` that point to data files, in document order."""
    return F.filter(_extract_matches(ANCHOR), lambda href: href.contains(marker))


def data_urls() -> Column:
    """Return the distinct full URLs of the data files that a page links to."""
    origin = extract_origin(col("url"))
    return transform(array_distinct(data_links()), lambda link: concat(origin, link))


def extract_file_names(pages_df: DataFrame) -> DataFrame:
    """Extract the distinct file names in each listing, sorted and numbered, with their URLs.

    Uses a listing's relative links if it has any; otherwise parses it as plain text.
    """
    links_df = filter_successful_visits(pages_df).withColumn(
        "links", _extract_matches(RELATIVE_LINK)
    )
    names = when(size("links") > 0, col("links")).otherwise(
        _extract_matches(PLAIN_TEXT_NAME)
    )
    exploded_names = posexplode(sort_array(array_distinct(names))).alias(
        "place", "file_name"
    )
    return links_df.select("page_id", "url", exploded_names).selectExpr(
        "page_id", "file_name", "place + 1 AS name_no", "url || file_name AS file_url"
    )


def extract_file_urls(pages_df: DataFrame) -> DataFrame:
    """Extract each listing's distinct `file_urls`, recording the extraction method in `found_by`.

    In order of precedence: 'anchor' (data file links), 'relative' links, then plain 'text'.
    """
    links_df = filter_successful_visits(pages_df).withColumns(
        {"anchors": data_urls(), "links": _extract_matches(RELATIVE_LINK)}
    )
    has_anchors = size("anchors") > 0
    has_links = size("links") > 0
    names = when(has_links, col("links")).otherwise(_extract_matches(PLAIN_TEXT_NAME))
    resolved_urls = transform(array_distinct(names), lambda name: concat("url", name))
    return links_df.select(
        "url",
        *VISIT_ORDER,
        when(has_anchors, col("anchors")).otherwise(resolved_urls).alias("file_urls"),
        when(has_anchors, "anchor")
        .when(has_links, "relative")
        .otherwise("text")
        .alias("found_by"),
    )


def extract_file_links(
    pages_df: DataFrame, marker: str = DATA_FILE_MARKER
) -> DataFrame:
    """Extract each listing's data file links, including duplicates, with file name and URL."""
    path = col("link_path")
    return (
        filter_successful_visits(pages_df)
        .select(
            "page_id", "url", posexplode(data_links(marker)).alias("place", "link_path")
        )
        .select(
            "page_id",
            (col("place") + 1).alias("link_no"),
            path,
            file_name(path).alias("file_name"),
            concat(extract_origin(col("url")), path).alias("file_url"),
        )
    )


def diff_listings(pages_df: DataFrame) -> DataFrame:
    """Return the data files added or removed between consecutive fetches of each listing."""
    url_groups = OrderedGroups(["url"], VISIT_ORDER)
    listings_df = filter_successful_visits(pages_df).select(
        "url",
        *VISIT_ORDER,
        transform(data_links(), lambda link: file_name(link)).alias("now"),
    )
    with_previous_df = url_groups.walk(
        listings_df,
        lambda df: url_groups.previous(df, "last_visit", "now"),
        sized_by=pages_df,
    )
    return (
        with_previous_df.withColumn("earlier", coalesce("last_visit.now", array()))
        .selectExpr(
            "page_id",
            "url",
            "fetched_at",
            """stack(2, 'added', array_except(now, earlier), 'removed', array_except(earlier, now))
               AS (change_kind, names)""",
        )
        .selectExpr(
            "page_id", "url", "fetched_at", "explode(names) AS file_name", "change_kind"
        )
    )
