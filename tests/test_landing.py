"""Tests for ingesting a landing folder too large to hold in a single task, using synthetic pages."""

from furlong.sources.page_files import land_page_files
from tests.support import record_batch_sizes


def test_pages_are_decoded_in_small_batches(spark, store, tmp_path, monkeypatch):
    folder = tmp_path / "landing" / "meeting=1" / "race=1"
    page_count = 20 * spark.sparkContext.defaultParallelism
    folder.mkdir(parents=True)
    for attempt in range(page_count):
        (folder / f"form_20250902T000100.000000Z_{attempt}_200.html").write_text(
            "x" * 250_000
        )

    batch_sizes = record_batch_sizes(spark, monkeypatch)
    receipts_df = land_page_files(store, str(tmp_path / "landing"))
    assert receipts_df.groupBy("html_length").count().collect() == [
        (250_000, page_count)
    ]
    assert max(batch_sizes) < 2 << 20
