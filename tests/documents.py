"""Builders for synthetic feed responses and race pages."""

import json


def feed_body(*meetings: dict | None, group: str = "Australia", **extra_fields) -> str:
    groups = [
        {"group": "International", "meetings": [{"id": "abroad"}]},
        {"group": group, "meetings": meetings},
    ]
    return json.dumps({"data": {"meetingsGrouped": groups}, **extra_fields})


def html_tag(css_class: str, *content: str, name: str = "div") -> str:
    return f'<{name} class="{css_class}">{"".join(content)}</{name}>'


def detail_row(label: str, content: str) -> str:
    return html_tag(
        "event-header__expand-column-row",
        html_tag("header", label, name="span"),
        content,
    )


def result_table(kind: str, *columns: tuple[str, ...]) -> str:
    """Build an HTML result table. Each column is a tuple of a header followed by its values."""
    css_class = "selection-result__table-column"
    cells = [
        html_tag(
            css_class,
            html_tag(f"{css_class}-header", header),
            *[html_tag(f"{css_class}-details", value) for value in values],
        )
        for header, *values in columns
    ]
    return html_tag(f"selection-result__table {kind}", *cells)


def result_block(heading: str, place: str = "1st", *tables: str, **info: str) -> str:
    return html_tag(
        "selection-result",
        html_tag("selection-result__competitor-place", place),
        html_tag("selection-result__info-competitor-name", f"<a>{heading}</a>"),
        *[
            html_tag(f"selection-result__info-{name}", text)
            for name, text in info.items()
        ],
        *tables,
    )


def overview_block(
    heading: str, rating: str = "70", scratched: bool = False, content: str = ""
) -> str:
    return html_tag(
        "event-selection-row-container" + " selection-scratched" * scratched,
        html_tag("horseracing-selection-details-name", heading),
        html_tag("event-selection-row-right__column--rating", rating),
        content,
    )


def form_block(heading: str, extras=(), grid=(), scratched: bool = False) -> str:
    """Build a form block from ``extras`` and ``grid`` (label, value) pairs. A None grid value omits its element."""
    box_class = "form-grid-box"
    boxes = [
        html_tag(
            box_class,
            html_tag(f"{box_class}__header", label),
            "" if value is None else html_tag(f"{box_class}__details", value),
        )
        for label, value in grid
    ]
    name = html_tag("selection-details__name", f"<strong>{heading}</strong>")
    spans = [
        f"<span><strong>{label}</strong> {value}</span>" for label, value in extras
    ]
    return html_tag(
        "form-guide-full-form__selection",
        html_tag("selection-details" + "--scratched" * scratched, name),
        html_tag("racing-full-form-text", *spans),
        *boxes,
    )
