"""CSS selectors for the three race page types, and a single-pass parser that extracts their raw text.

Each page is parsed into one nested row within its partition, so HTML is never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_type

from furlong.ingest.markup import DOCUMENT, Page
from furlong.schemas import (
    EXTRA_COLUMNS,
    GRID_COLUMNS,
    LANDED_PAGES,
    RACE_DETAILS,
    build_schema,
)

PAGE_KINDS = ("results", "overview", "form")


def _map_labels_to_columns(labels: str, columns: list[str]) -> dict[str, str]:
    return dict(
        zip([label.strip() for label in labels.split(",")], columns, strict=True)
    )


# Page labels, listed in the same order as the raw columns they map to.
DETAIL_LABELS = _map_labels_to_columns(
    "Prize, 1st, 2nd, 3rd, Time, Sectional Time, Track Info", RACE_DETAILS.value_columns
)
EXTRA_LABELS = _map_labels_to_columns("Flucs, All, Dry, Wet, Starts", EXTRA_COLUMNS)
GRID_LABELS = _map_labels_to_columns(
    """Career, Last 10, Prize, Avg Earn, Last Win, Win %, Place %, T/J Win %, J/H, 12 Month, Season, Track,
    Distance, Track/Dist, Firm, Good, Soft, Heavy, Wet, 1st Up, 2nd Up, 3rd Up, Class, Group 1, Group 2,
    Group 3, Listed, Clockwise, A-Clockwise, Night, Synthetic, As Fav, ROI $""",
    GRID_COLUMNS,
)

# CSS selectors for the single-value fields in a runner block.
_RESULT_SELECTORS = {
    "place": ".selection-result__competitor-place",
    "barrier": ".selection-result__info-barrier",
    "age": ".selection-result__info-age",
    "sex": ".selection-result__info-sex",
    "trainer": ".selection-result__info-trainer",
    "jockey": ".selection-result__info-jockey",
    "weight": ".selection-result__info-weight",
    "pedigree": ".selection-result__info-sire",
}
_OVERVIEW_SELECTORS = {
    "form_letters": ".form-letters",
    "rating": ".event-selection-row-right__column--rating",
    "last_race": ".event-selection-row-right__column--lastRace",
    "best_win": ".odds-link__odds",
}

_CELLS_SCHEMA = ArrayType(build_schema("label, value"))
_BLOCKS_SCHEMA = ArrayType(
    build_schema(
        "heading, scratched boolean",
        fields=build_schema(*_RESULT_SELECTORS, *_OVERVIEW_SELECTORS),
        margins=_CELLS_SCHEMA,
        odds=_CELLS_SCHEMA,
        extras=_CELLS_SCHEMA,
        grid=_CELLS_SCHEMA,
    )
)
_DETAILS_SCHEMA = ArrayType(build_schema("label, own_text, next_text"))

PAGE_CONTENT_SCHEMA = build_schema(details=_DETAILS_SCHEMA, blocks=_BLOCKS_SCHEMA)

_PAGES_PER_BATCH = 256

Cells = list[tuple[str, str | None]]


class _RunnerBlock(NamedTuple):
    """Raw data for one runner on one page. Fields match the element type of ``_BLOCKS_SCHEMA``."""

    heading: str | None
    scratched: bool = False
    fields: dict[str, str | None] | None = None
    margins: Cells | None = None
    odds: Cells | None = None
    extras: Cells | None = None
    grid: Cells | None = None


def _extract_fields(
    page: Page, block: int, selectors: dict[str, str]
) -> dict[str, str | None]:
    return {
        name: page.text(page.first(block, selector))
        for name, selector in selectors.items()
    }


def _cells(
    page: Page, containers: list[int], label_selector: str, value_selector: str
) -> Cells:
    return [
        (page.text(header), page.text(page.first(container, value_selector)))
        for container in containers
        if (header := page.first(container, label_selector)) is not None
    ]


def _extract_nested_text(
    page: Page, block: int, outer_selector: str, inner_selector: str
) -> str | None:
    return page.text(
        next(
            iter(page.each_within(page.each(block, outer_selector), inner_selector)),
            None,
        )
    )


def _extract_table_cells(page: Page, block: int, kind: str) -> Cells:
    tables = [
        table
        for table in page.each(block, ".selection-result__table")
        if page.is_a(table, kind)
    ]
    column_selector = ".selection-result__table-column"
    return _cells(
        page,
        page.each_within(tables, column_selector),
        f"{column_selector}-header",
        f"{column_selector}-details",
    )


def _result_block(page: Page, block: int) -> _RunnerBlock:
    return _RunnerBlock(
        heading=_extract_nested_text(
            page, block, ".selection-result__info-competitor-name", "a"
        ),
        fields=_extract_fields(page, block, _RESULT_SELECTORS),
        margins=_extract_table_cells(page, block, ".margin"),
        odds=_extract_table_cells(page, block, ".odds"),
    )


def _overview_block(page: Page, block: int) -> _RunnerBlock:
    return _RunnerBlock(
        heading=page.text(page.first(block, ".horseracing-selection-details-name")),
        scratched=page.is_a(block, ".selection-scratched"),
        fields=_extract_fields(page, block, _OVERVIEW_SELECTORS),
    )


def _form_block(page: Page, block: int) -> _RunnerBlock:
    spans = page.each(page.first(block, ".racing-full-form-text"), "span")
    grid_boxes = page.each(block, ".form-grid-box")
    return _RunnerBlock(
        heading=_extract_nested_text(page, block, ".selection-details__name", "strong"),
        scratched=page.first(block, ".selection-details--scratched") is not None,
        extras=[
            (page.text(label), page.text(span, separator=" "))
            for span in spans
            if (label := page.first(span, "strong")) is not None
        ],
        grid=_cells(
            page, grid_boxes, ".form-grid-box__header", ".form-grid-box__details"
        ),
    )


_RUNNER_BLOCK_PARSERS = {
    "results": (".selection-result", _result_block),
    "overview": (".event-selection-row-container", _overview_block),
    "form": (".form-guide-full-form__selection", _form_block),
}


def _parse_page(kind: str, html: str | None) -> tuple[list[tuple], list[_RunnerBlock]]:
    if not html or kind not in _RUNNER_BLOCK_PARSERS:
        return [], []
    page = Page(html)
    detail_rows = (
        page.each(DOCUMENT, ".event-header__expand-column-row")
        if kind == "results"
        else []
    )
    details = [
        (page.text(label), page.own_text(row), page.text(page.next_sibling(label)))
        for row in detail_rows
        if (label := page.first(row, ".header")) is not None
    ]
    selector, parse_block = _RUNNER_BLOCK_PARSERS[kind]
    return details, [
        parse_block(page, block) for block in page.each(DOCUMENT, selector)
    ]


def parse_html(pages: DataFrame) -> DataFrame:
    """Parse ``html`` according to ``page_kind``, replacing it with the ``PAGE_CONTENT_SCHEMA`` columns."""
    details_type = to_arrow_type(_DETAILS_SCHEMA)
    blocks_type = to_arrow_type(_BLOCKS_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _PAGES_PER_BATCH):
                chunk = batch.slice(offset, _PAGES_PER_BATCH)
                parsed_pages = map(
                    _parse_page,
                    chunk["page_kind"].to_pylist(),
                    chunk["html"].to_pylist(),
                )
                details, blocks = zip(*parsed_pages, strict=True)
                yield (
                    chunk.drop_columns("html")
                    .append_column("details", pa.array(details, details_type))
                    .append_column("blocks", pa.array(blocks, blocks_type))
                )

    return pages.mapInArrow(
        parse_batches, build_schema(pages.drop("html").schema, PAGE_CONTENT_SCHEMA)
    )


def parse_pages(landed_pages: DataFrame, *kinds: str) -> DataFrame:
    """Parse HTTP 200 pages of the given ``kinds`` (default: all) into key and ``PAGE_CONTENT_SCHEMA`` columns."""
    successful_pages = landed_pages.where("status = 200").where(
        col("page_kind").isin(*(kinds or PAGE_KINDS))
    )
    return parse_html(successful_pages.select(*LANDED_PAGES.key, "html"))


def parse_distinct_pages(landed_pages: DataFrame, *kinds: str) -> DataFrame:
    """Run ``parse_pages`` and deduplicate the result on the landed page key."""
    return parse_pages(landed_pages, *kinds).dropDuplicates(LANDED_PAGES.key)
