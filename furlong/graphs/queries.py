"""Query entry points that run the graph jobs against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from furlong.graphs import elo, identities, pedigree, rank, rivalries
from furlong.schemas import HORSE_RESULTS, MEETINGS
from furlong.sources.store import Store, read_tables


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of horses that have met more than once."""
    return rivalries.compute_head_to_head(*read_tables(spark, data_dir, HORSE_RESULTS))


def form_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group horses that can be compared, directly or transitively, through shared races."""
    return rivalries.find_form_line_groups(*read_tables(spark, data_dir, HORSE_RESULTS))


def pedigree_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each horse's ancestors, with no depth limit."""
    return pedigree.find_ancestors(*read_tables(spark, data_dir, HORSE_RESULTS))


def beaten_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score horses by PageRank over the graph of who beat whom."""
    return rank.compute_beaten_pagerank(*read_tables(spark, data_dir, HORSE_RESULTS))


def horse_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each horse's final and peak Elo rating."""
    return elo.compute_elo_ratings(
        *read_tables(spark, data_dir, HORSE_RESULTS, MEETINGS)
    )


def resolve_horse_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start with a stable horse id."""
    store = Store(spark, data_dir)
    return identities.resolve_identities(
        store.read(HORSE_RESULTS, spread=True), store.read(MEETINGS)
    )
