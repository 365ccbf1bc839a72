"""Schema drift audits for landed data: new JSON keys, new page labels and unmatched runner names."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, flatten, inline, transform, when
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_type

from furlong.ingest import extract, pages
from furlong.ingest.page_layouts import (
    DETAIL_LABELS,
    EXTRA_LABELS,
    GRID_LABELS,
    PAGE_KINDS,
    parse_pages,
)
from furlong.operators.arrow import limit_batch_size
from furlong.schemas import LANDED_FEED, LANDED_PAGES, build_schema
from furlong.sources.scratch import checkpoint

_PATH_COUNTS_SCHEMA = ArrayType(build_schema("path, json_type, members bigint"))

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

# Matches a string literal, a run of text without strings or brackets, or a single bracket.
_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++|.', re.DOTALL)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_json(text: str):
    return json.loads(text, parse_int=float, parse_constant=_reject_json_constant)


def _parse_deeply_nested_json(text: str):
    """Parse JSON, falling back to iterative parsing (innermost container first) on ``RecursionError``."""
    with suppress(RecursionError):
        return _parse_json(text)

    def build_container(tokens: list[str], children: list):
        parsed = _parse_json("".join(tokens))
        for key, value in (
            parsed.items() if isinstance(parsed, dict) else enumerate(parsed)
        ):
            if isinstance(value, list):
                parsed[key] = children[int(value[0])]
        return parsed

    # One (tokens, children) pair per open container. The token "[n]" is a placeholder for its n-th child.
    stack = [([], [])]
    for token in _JSON_TOKEN_PATTERN.findall(text):
        if token in "[{":
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in "]}" and len(stack) > 1:
            container = build_container(*stack.pop())
            stack[-1][0].append(f"[{len(stack[-1][1])}]")
            stack[-1][1].append(container)
    if len(stack) > 1 or _parse_json("".join(stack[0][0])) != [0]:
        raise ValueError("Not one JSON value")
    return stack[0][1][0]


def _count_json_paths(body: str | None) -> list[tuple[str, str, int]]:
    """Count each JSON path and type in a response. Uses Python because SQL cannot traverse arbitrary nesting."""
    try:
        document = _parse_deeply_nested_json(body or "{}")
    except ValueError:
        return []
    counts = Counter()
    stack = [("", document)] if isinstance(document, dict) else []
    while stack:
        path, container = stack.pop()
        if isinstance(container, list):
            children = [(f"{path}[]", element) for element in container]
        else:
            children = [(f"{path}.{key}", value) for key, value in container.items()]
            counts.update([(child_path, type(value)) for child_path, value in children])
        stack += [child for child in children if isinstance(child[1], dict | list)]
    return [
        (path[1:].encode(errors="replace").decode(), _JSON_TYPES[value_type], count)
        for (path, value_type), count in counts.items()
    ]


def feed_key_census(landed_feed: DataFrame) -> DataFrame:
    """Return the occurrence count, response count and date range of each feed key path and JSON type.

    The result is materialised eagerly so that tasks hold only a small batch of responses, regardless of
    the session configuration.
    """
    path_counts_type = to_arrow_type(_PATH_COUNTS_SCHEMA)

    def count_batch_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path_counts = pa.array(
                map(_count_json_paths, batch["body"].to_pylist()), path_counts_type
            )
            yield batch.drop_columns("body").append_column("members", path_counts)

    responses = landed_feed.select(*LANDED_FEED.key, "body")
    path_stats = (
        responses.mapInArrow(
            count_batch_paths,
            build_schema(responses.drop("body").schema, members=_PATH_COUNTS_SCHEMA),
        )
        .dropDuplicates(LANDED_FEED.key)
        .select("feed_date", inline("members"))
        .groupBy("path", "json_type")
        .agg(
            expr("sum(members) AS occurrences"),
            expr("count(*) AS responses"),
            expr("min(feed_date) AS first_date"),
            expr("max(feed_date) AS last_date"),
        )
    )
    with limit_batch_size(landed_feed.sparkSession):
        return checkpoint(path_stats)


def count_page_labels(landed_pages: DataFrame) -> DataFrame:
    """Count occurrences and fetched pages per label, and flag the labels that the loader reads."""
    labels_by_section = {
        "details": transform("details.label", extract.bare_label),
        "extras": transform(flatten("blocks.extras")["label"], extract.bare_label),
        "grid": flatten("blocks.grid")["label"],
    }
    label = col("label")
    is_known_by_section: dict[str, Column] = {
        "details": label.isin(*DETAIL_LABELS),
        "extras": extract.extra_label(label).isin(*EXTRA_LABELS),
        "grid": label.isin(*GRID_LABELS),
    }
    # Flag each label's first occurrence on a page so that pages can be counted without a distinct count.
    occurrences_sql = """inline(transform(labels, (label, i) ->
        struct(label, array_position(labels, label) = i + 1 AS first)))"""
    return (
        parse_pages(landed_pages, "results", "form")
        .select(
            *LANDED_PAGES.key,
            *[labels.alias(section) for section, labels in labels_by_section.items()],
        )
        .dropDuplicates(LANDED_PAGES.key)
        .unpivot([], list(labels_by_section), "section", "labels")
        .selectExpr("section", occurrences_sql)
        .groupBy("section", "label")
        .agg(expr("count(*) AS occurrences"), expr("count_if(first) AS page_count"))
        .withColumn(
            "is_known",
            coalesce(
                *[
                    when(col("section") == section, is_known)
                    for section, is_known in is_known_by_section.items()
                ]
            ),
        )
    )


def find_unmatched_runner_names(landed_pages: DataFrame) -> DataFrame:
    """Find finishers in complete runs with no name match on the overview or form page, and report the reason."""
    page_runners = parse_pages(landed_pages.where(pages.within_attempts())).select(
        *LANDED_PAGES.key,
        transform("blocks.heading", extract.runner_name).alias("names"),
        "blocks.scratched",
    )
    # Pivot the names from all three pages into one row per run to avoid a join.
    runs = page_runners.groupBy(*pages.RUN).agg(
        *[
            expr(
                f"min_by(struct(names, scratched), attempt) FILTER (WHERE page_kind = '{kind}') AS {kind}"
            )
            for kind in PAGE_KINDS
        ]
    )
    reason_sql = """
        CASE WHEN array_contains(page.names, name) THEN 'scratched'
             WHEN exists(page.names, other -> lower(other) = lower(name)) THEN 'case'
             WHEN size(page.names) = 0 THEN 'empty_page'
             ELSE 'absent' END AS reason"""
    return (
        runs.dropna(subset=list(PAGE_KINDS))
        .unpivot([*pages.RUN, "results"], ["overview", "form"], "page_kind", "page")
        .selectExpr("* EXCEPT (results)", "posexplode(results.names) AS (index, name)")
        .where(
            "NOT array_contains(filter(page.names, (other, i) -> NOT page.scratched[i]), name)"
        )
        .selectExpr(
            *pages.RUN, "index + 1 AS position", "page_kind", "name", reason_sql
        )
    )
