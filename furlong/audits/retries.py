"""Cost and benefit of each additional fetch attempt, for tuning the retry limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, flatten, when

from furlong.ingest import feed, pages
from furlong.ingest.page_layouts import PAGE_KINDS


def _request_count_sql(first_success_sql: str) -> str:
    """Build SQL that collects a group's distinct attempts, up to and including the first success if there is one."""
    return f"filter(collect_set(attempt), made -> made <= coalesce({first_success_sql}, made))"


def _summarise_feed_runs(landed_feed: DataFrame, max_attempts: int) -> DataFrame:
    # Map out-of-range attempts to max_attempts + 1, so they exceed every limit but their run is still counted.
    normalised_feed = landed_feed.withColumn(
        "attempt",
        expr(f"if(attempt BETWEEN 1 AND {max_attempts}, attempt, {max_attempts + 1})"),
    )
    terminal_filter = f"FILTER (WHERE {feed.IS_TERMINAL_OUTCOME_SQL})"
    return (
        feed.decode_responses(normalised_feed, attempts=max_attempts + 1)
        .groupBy(*feed.RUN)
        .agg(
            expr(
                f"if(min_by(outcome, attempt) {terminal_filter} = 'loaded', min(attempt) {terminal_filter}, NULL) AS loads_from"
            ),
            expr(
                f"{_request_count_sql(f'min(attempt) {terminal_filter}')} AS requests"
            ),
        )
    )


def _summarise_page_runs(
    landed_pages: DataFrame, worklist: DataFrame, max_attempts: int
) -> DataFrame:
    normalised_pages = landed_pages.withColumn(
        "attempt", when(pages.within_attempts(max_attempts), col("attempt"))
    )
    first_success_sql = "min(attempt) FILTER (WHERE status = 200)"
    attempts_by_kind = normalised_pages.groupBy(*pages.RUN, "page_kind").agg(
        expr(f"{first_success_sql} AS fetched"),
        expr(f"{_request_count_sql(first_success_sql)} AS requests"),
    )
    required_attempts = when(col("page_kind").isin(*PAGE_KINDS), col("fetched"))
    runs = attempts_by_kind.groupBy(*pages.RUN).agg(
        when(
            count(required_attempts) == len(PAGE_KINDS), F.max(required_attempts)
        ).alias("loads_from"),
        flatten(collect_list("requests")).alias("requests"),
    )
    return runs.join(worklist, "race_id", "left_semi")


def retry_limit_outcomes(
    landed_feed: DataFrame,
    landed_pages: DataFrame,
    worklist: DataFrame,
    max_attempts: int = 10,
) -> DataFrame:
    """Count the runs that would load and the requests made, per stage and ``attempt_limit`` up to ``max_attempts``.

    Each run is evaluated once to find the lowest limit at which it loads. ``gained`` counts the runs that
    require exactly that limit.
    """
    runs_by_stage = {
        "feed": _summarise_feed_runs(landed_feed, max_attempts),
        "pages": _summarise_page_runs(landed_pages, worklist, max_attempts),
    }
    limit_aggregates = [
        f"""struct({limit} AS attempt_limit, count(*) AS runs, count_if(loads_from <= {limit}) AS loaded,
                   count_if(loads_from = {limit}) AS gained,
                   coalesce(sum(size(filter(requests, made -> made <= {limit}))), 0) AS requests)"""
        for limit in range(1, max_attempts + 1)
    ]
    feed_totals, page_totals = (
        runs.selectExpr(f"array({', '.join(limit_aggregates)}) AS totals").selectExpr(
            f"'{stage}' AS stage", "inline(totals)"
        )
        for stage, runs in runs_by_stage.items()
    )
    return feed_totals.union(page_totals)
