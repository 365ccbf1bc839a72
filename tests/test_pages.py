"""Tests for page extraction and loading, using a brute-force reference parser and hand-written pages."""

import time
from collections import Counter

import pytest
from furlong.audits import queries as audits
from furlong.ingest import queries
from furlong.ingest.page_layouts import DETAIL_LABELS, EXTRA_LABELS, GRID_LABELS
from tests import slow_pages
from tests.documents import (
    detail_row,
    form_block,
    overview_block,
    result_block,
    result_table,
)
from tests.support import assert_same_rows, at


def test_page_label_counts_match_reference(spark, data_dir):
    occurrences, page_counts = Counter(), Counter()
    for page in slow_pages.fetched_pages(data_dir):
        labels = [("details", label) for label, _ in page.details]
        for runner in page.runners if page.kind == "form" else []:
            labels += [
                ("extras", label) for label, _ in slow_pages.parse_extras(runner.block)
            ]
            labels += [
                ("grid", label) for label, _ in slow_pages.parse_form_grid(runner.block)
            ]
        occurrences.update(labels)
        page_counts.update(set(labels))
    known_labels = {
        "details": DETAIL_LABELS,
        "extras": EXTRA_LABELS,
        "grid": GRID_LABELS,
    }
    expected = [
        {
            "section": section,
            "label": label,
            "occurrences": count,
            "page_count": page_counts[section, label],
            "is_known": label in known_labels[section]
            or (section == "extras" and label.lower().startswith("flucs")),
        }
        for (section, label), count in occurrences.items()
    ]
    assert_same_rows(audits.page_label_census(spark, data_dir), expected)


def test_unmatched_runner_names_are_reported_with_reason(spark, data_dir):
    expected = []
    for (race_id, landed_at), run in slow_pages.read_complete_runs(data_dir).items():
        for finisher in run["results"].runners:
            name = finisher.values["name"]
            for kind in ("overview", "form"):
                names = [runner.values["name"] for runner in run[kind].runners]
                reasons = {
                    "scratched": name in names,
                    "case": name.lower() in map(str.lower, names),
                    "empty_page": not names,
                }
                if name not in [runner.values["name"] for runner in run[kind].active]:
                    reason = next(
                        (reason for reason, applies in reasons.items() if applies),
                        "absent",
                    )
                    finisher_key = {
                        "race_id": race_id,
                        "landed_at": landed_at,
                        "position": finisher.position,
                    }
                    expected.append(
                        finisher_key
                        | {"page_kind": kind, "name": name, "reason": reason}
                    )
    assert_same_rows(audits.unmatched_runner_names(spark, data_dir), expected)
