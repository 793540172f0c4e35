"""Catalog search and sampling jobs."""

from pyspark.sql import DataFrame, SparkSession

from listenlab.functions.randomness import DEFAULT_SEED
from listenlab.operators import search
from listenlab.plans.inputs import Inputs
from listenlab.sources.outputs import Workspace


def _load_valid_requests(inputs: Inputs, output_dir: str | None) -> DataFrame:
    valid, invalid = search.validate_offsets(inputs.read("search_requests"))
    Workspace.open(inputs.spark, output_dir).report("invalid_search_requests", invalid)
    return valid


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog items that match each search request's wildcard and filters."""
    inputs = Inputs(spark, data_dir)
    return search.count_matches(
        inputs.read("search_requests"), inputs.read("music_catalog")
    )


def search_result_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    page_size: int = search.PAGE_SIZE,
) -> DataFrame:
    """Return one page of hits per valid search request and item type."""
    inputs = Inputs(spark, data_dir)
    requests = _load_valid_requests(inputs, output_dir)
    return search.get_result_pages(requests, inputs.read("music_catalog"), page_size)


def sample_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one catalog item per valid request, using a random item type, wildcard and offset."""
    inputs = Inputs(spark, data_dir)
    requests = _load_valid_requests(inputs, output_dir)
    return search.sample_random_items(requests, inputs.read("music_catalog"), seed)


def catalog_reach_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many tracks in each genre are reachable by random wildcard search."""
    return search.count_reachable_by_genre(
        Inputs(spark, data_dir).read("music_catalog")
    )
