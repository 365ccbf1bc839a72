"""Reference implementation that parses landed pages one at a time with the standard library's HTML parser."""

from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

from furlong.ingest.page_layouts import DETAIL_LABELS, EXTRA_LABELS, GRID_LABELS
from furlong.schemas import HORSE_RESULTS
from tests.support import read_rows


@dataclass(eq=False)
class Node:
    marks: set[str]
    children: list = field(default_factory=list)

    def below(self, *selectors: str) -> list["Node"]:
        elements = [child for child in self.children if isinstance(child, Node)]
        return [
            node
            for child in elements
            for node in [child] * (child.marks >= set(selectors))
            + child.below(*selectors)
        ]

    def words(self) -> list[str]:
        parts = [
            child.words() if isinstance(child, Node) else [child.strip()]
            for child in self.children
        ]
        return [word for part in parts for word in part if word]

    def text(self, *selectors: str) -> str | None:
        matches = [self]
        for selector in selectors:
            matches = [node for scope in matches for node in scope.below(selector)]
        return "".join(matches[0].words()) if matches else None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node(set())]

    def handle_starttag(self, tag, attrs):
        node = Node(
            {tag, *[f".{token}" for token in (dict(attrs).get("class") or "").split()]}
        )
        self.path[-1].children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta", "wbr"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if tag in node.marks]
        del self.path[max(depths, default=len(self.path)) :]
        self.path[-1].children.append("")

    def handle_comment(self, data):
        self.path[-1].children.append("")

    handle_decl = handle_comment

    def handle_data(self, data):
        siblings = self.path[-1].children
        if not self.path[-1].marks & {"script", "style"}:
            siblings.append(
                (siblings.pop() if siblings and isinstance(siblings[-1], str) else "")
                + data
            )


def parse_html_tree(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def _parse_number_and_name(heading: str | None) -> dict:
    number, dot, name = (heading or "").partition(".")
    return {
        "running_number": number.strip() * bool(dot),
        "name": name.strip() if dot else number,
    }


def _extract_label_value_pairs(
    boxes: list[Node], label_selector: str, value_selector: str
) -> list[tuple]:
    return [
        (box.text(label_selector), box.text(value_selector))
        for box in boxes
        if box.below(label_selector)
    ]


def _parse_detail_row(row: Node) -> tuple[str, str]:
    label = row.below(".header")[0]
    (parent,) = [node for node in [row, *row.below()] if label in node.children]
    next_siblings = [
        node
        for node in parent.children[parent.children.index(label) + 1 :]
        if isinstance(node, Node)
    ]
    direct_text = "".join(
        child for child in row.children if isinstance(child, str)
    ).strip()
    return label.text().rstrip(":"), direct_text or (
        next_siblings[0].text() if next_siblings else ""
    )


def _parse_result_block(block: Node) -> dict:
    def get_info(name: str) -> str:
        return block.text(f".selection-result__info-{name}") or ""

    def parse_table(selector: str) -> list[tuple]:
        column = ".selection-result__table-column"
        boxes = [
            box
            for table in block.below(".selection-result__table", selector)
            for box in table.below(column)
        ]
        return [
            cell
            for cell in _extract_label_value_pairs(
                boxes, f"{column}-header", f"{column}-details"
            )
            if cell[1] is not None
        ]

    keys = ("400", "800", "Margin")
    margins = {
        next((key for key in keys if key in header), ""): text
        for header, text in parse_table(".margin")
    }
    return {
        **_parse_number_and_name(
            block.text(".selection-result__info-competitor-name", "a")
        ),
        "finish_position": block.text(".selection-result__competitor-place") or "",
        **{name: get_info(name) for name in ("age", "weight")},
        **{name: get_info(name).strip("()") for name in ("barrier", "sex")},
        **{
            name: get_info(name).replace(f"{name[0].upper()}:", "").strip()
            for name in ("trainer", "jockey")
        },
        **dict(
            zip(("sire", "dam"), get_info("sire").partition(" x ")[::2], strict=True)
        ),
        **{f"position_{metres}m": margins.get(metres, "") for metres in ("400", "800")},
        "margin": margins.get("Margin", ""),
        "sp": dict(parse_table(".odds")).get("SP", ""),
    }


def _parse_overview_block(block: Node) -> dict:
    prefix = ".event-selection-row-right__column--"
    selectors = {
        "form_letters": ".form-letters",
        "rating": f"{prefix}rating",
        "last_race": f"{prefix}lastRace",
    }
    return {
        "name": _parse_number_and_name(
            block.text(".horseracing-selection-details-name")
        )["name"],
        **{
            name: block.text(selector) or ""
            for name, selector in (selectors | {"best_win": ".odds-link__odds"}).items()
        },
    }


def parse_extras(block: Node) -> list[tuple[str, str]]:
    spans = [
        span
        for container in block.below(".racing-full-form-text")[:1]
        for span in container.below("span")
    ]
    return [
        (
            span.text("strong").rstrip(":"),
            " ".join(span.words()).partition(":")[2].strip(),
        )
        for span in spans
        if span.below("strong")
    ]


def parse_known_extras(block: Node) -> dict:
    extras = {
        "Flucs" if label.lower().startswith("flucs") else label: text
        for label, text in parse_extras(block)
    }
    return {
        name: extras[label] for label, name in EXTRA_LABELS.items() if label in extras
    }


def parse_form_grid(block: Node) -> list[tuple]:
    return _extract_label_value_pairs(
        block.below(".form-grid-box"),
        ".form-grid-box__header",
        ".form-grid-box__details",
    )


def _parse_form_block(block: Node) -> dict:
    grid = {label: text for label, text in parse_form_grid(block) if text is not None}
    return {
        "name": _parse_number_and_name(
            block.text(".selection-details__name", "strong")
        )["name"],
        **dict.fromkeys(EXTRA_LABELS.values(), ""),
        **parse_known_extras(block),
        **{name: grid.get(label, "") for label, name in GRID_LABELS.items()},
    }


@dataclass
class Runner:
    position: int
    block: Node
    scratched: bool
    values: dict


@dataclass
class FetchedPage:
    key: dict
    kind: str
    details: list[tuple[str, str]]
    runners: list[Runner]

    @property
    def active(self) -> list[Runner]:
        return [runner for runner in self.runners if not runner.scratched]

    @property
    def detail_values(self) -> dict:
        return {
            name: dict(self.details).get(label) for label, name in DETAIL_LABELS.items()
        }


_LAYOUTS = {
    "results": (".selection-result", _parse_result_block, lambda block: False),
    "overview": (
        ".event-selection-row-container",
        _parse_overview_block,
        lambda block: ".selection-scratched" in block.marks,
    ),
    "form": (
        ".form-guide-full-form__selection",
        _parse_form_block,
        lambda block: block.below(".selection-details--scratched"),
    ),
}


@cache
def fetched_pages(data_dir: str) -> list[FetchedPage]:
    """Return the distinct pages with HTTP status 200, ordered by landing time and attempt."""
    pages = {}
    for row in read_rows(data_dir, "landed_pages"):
        if row["status"] == 200 and row["page_kind"] in _LAYOUTS:
            root, (selector, parse_block, is_scratched) = (
                parse_html_tree(row["html"]),
                _LAYOUTS[row["page_kind"]],
            )
            detail_rows = (
                root.below(".event-header__expand-column-row")
                if row["page_kind"] == "results"
                else []
            )
            pages[
                row["landed_at"], row["attempt"], row["race_id"], row["page_kind"]
            ] = FetchedPage(
                {name: row[name] for name in ("race_id", "landed_at", "attempt")},
                row["page_kind"],
                [
                    _parse_detail_row(detail_row)
                    for detail_row in detail_rows
                    if detail_row.below(".header")
                ],
                [
                    Runner(
                        position, block, bool(is_scratched(block)), parse_block(block)
                    )
                    for position, block in enumerate(root.below(selector), start=1)
                ],
            )
    return [pages[key] for key in sorted(pages)]


def read_complete_runs(data_dir: str) -> dict[tuple, dict[str, FetchedPage]]:
    """Return the first successful page of each kind for runs that have all three kinds, ordered by landing time."""
    runs = defaultdict(dict)
    for page in fetched_pages(data_dir):
        if 1 <= page.key["attempt"] <= 5:
            runs[page.key["race_id"], page.key["landed_at"]].setdefault(page.kind, page)
    return {run_key: pages for run_key, pages in runs.items() if len(pages) == 3}


def load(
    data_dir: str, meeting_by_race: dict[str, str]
) -> tuple[list[dict], list[dict]]:
    """Return the race details and runners after loading the races in ``meeting_by_race``.

    Each runner has the ``landed_at`` of its run, or None if it is an existing row that was not overwritten.
    """
    details = {row["race_id"]: row for row in read_rows(data_dir, "race_details")}
    existing = read_rows(data_dir, "horse_results")
    runners = {
        (row["race_id"], row["running_number"]): row | {"landed_at": None}
        for row in existing
    }
    for (race_id, landed_at), pages in read_complete_runs(data_dir).items():
        if race_id not in meeting_by_race:
            continue
        details.setdefault(
            race_id, {"race_id": race_id, **pages["results"].detail_values}
        )
        for result in pages["results"].runners:
            row = dict.fromkeys(HORSE_RESULTS.columns, "") | result.values
            for candidate in pages["overview"].active + pages["form"].active:
                row |= (
                    candidate.values if candidate.values["name"] == row["name"] else {}
                )
            metadata = {
                "race_id": race_id,
                "meeting_id": meeting_by_race[race_id],
                "landed_at": landed_at,
            }
            runners[race_id, row["running_number"]] = row | metadata
    return list(details.values()), list(runners.values())
