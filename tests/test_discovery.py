"""Check that incremental file discovery lists only the landing folders that have changed."""

import os
from pathlib import Path

import pytest

from furlong.schemas import LANDED_FEED
from furlong.sources.discovery import SEAL_MARKER, PendingFiles
from furlong.sources.feed_files import SKIPPED_FILES, land_feed_files
from furlong.sources.views import run_sql


def land(folder: Path, *paths: str) -> None:
    """Create empty files with modification times backdated to 1970."""
    for path in paths:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).touch()
        os.utime(folder / path, (1, 1))


def test_lists_only_changed_folders_and_prunes_state_of_sealed_folders(store, tmp_path):
    folder = tmp_path / "landing"

    def discover(commit: bool = True) -> tuple[int, set[str]]:
        pending = PendingFiles(store, "trial", str(folder))
        files = {row.path.removeprefix(f"{folder}/") for row in pending.files.collect()}
        if commit:
            store.commit(pending.progress())
        return pending.listed_folders, files

    land(folder, "2020/01/a", "2020/02/b", "2021/01/c")
    assert discover() == (6, {"2020/01/a", "2020/02/b", "2021/01/c"})
    assert discover(commit=False) == (0, set())
    land(folder, "2020/01/late", "2021/02/d")
    assert (
        discover(commit=False)
        == discover()
        == (3, {"2020/01/a", "2020/01/late", "2021/02/d"})
    )
    land(folder, "2020/02/last", f"2020/{SEAL_MARKER}")
    assert "2020/02/last" in discover()[1]
    tracked_folders = run_sql(
        store, "SELECT path FROM trial_folders WHERE path LIKE '%/2020%'"
    )
    assert [path for path, in tracked_folders.collect()] == [str(folder / "2020")]
    land(folder, "2022/e")
    assert discover() == (2, {"2022/e"})
    land(folder, SEAL_MARKER)
    assert discover()[1] == {"2021/01/c", "2021/02/d", "2022/e"}
    assert discover(commit=False) == (0, set())


def test_ingests_late_empty_file_and_reports_misnamed_file_until_renamed(
    store, tmp_path
):
    folder = tmp_path / "landing"
    name_template = "2020-01-04_20250902T000100.000000Z_{}.json"
    land(folder, f"old/{name_template.format(1)}", "other/misnamed")
    land_feed_files(store, str(folder))
    land(folder, f"old/{name_template.format(2)}")
    land_feed_files(store, str(folder))
    assert store.read(SKIPPED_FILES).count() == 1
    (folder / "other/misnamed").rename(folder / "other" / name_template.format(3))
    land_feed_files(store, str(folder))
    assert sorted(store.read(LANDED_FEED).select("attempt", "body").collect()) == [
        (1, ""),
        (2, ""),
        (3, ""),
    ]
    assert store.read(SKIPPED_FILES).isEmpty()


def test_missing_folder_raises(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        PendingFiles(store, "trial", str(tmp_path / "absent"))
