"""Entry points that run the audits on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans.chain import build_layers
from reeltally.plans.queries import silver_movies_clean, silver_revenue_clean
from reeltally.plans.silver import get_valid_responses
from reeltally.quality import distributors, layers, loads, matching, metadata
from reeltally.sources.dataset import Dataset


def _read_valid_responses(spark: SparkSession, folder: str) -> DataFrame:
    return get_valid_responses(Dataset(spark, folder).bronze_movies())


def bronze_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values, duplicate ids, negative revenue and late reports per source file."""
    return loads.profile_file_quality(Dataset(spark, folder).bronze_revenue())


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find revenue corrections that an insert-only merge after every load would ignore."""
    return loads.find_ignored_corrections(Dataset(spark, folder).bronze_revenue())


def duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find reports that were probably resent under a new id, and the resulting excess revenue."""
    return loads.find_duplicates_across_ids(silver_revenue_clean(spark, folder))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing report dates within a title's run, so they can be requested from the source."""
    return loads.find_reporting_gaps(silver_revenue_clean(spark, folder))


def response_member_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types in the stored responses."""
    return metadata.profile_response_fields(Dataset(spark, folder).bronze_movies())


def metadata_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find metadata values that fail to parse and silently become null in silver."""
    return metadata.find_parse_failures(Dataset(spark, folder).bronze_movies())


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile yearly row counts and revenue from bronze to the fact table."""
    bronze_revenue = Dataset(spark, folder).bronze_revenue()
    return layers.reconcile_layers(bronze_revenue, _read_valid_responses(spark, folder))


def layer_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold, then check that each table's merge key is non-null and unique."""
    warehouse = Dataset(spark, folder).warehouse()
    build_layers(warehouse)
    return layers.check_merge_keys(warehouse)


def fanout_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find titles whose revenue is inflated by join fan-out from duplicate metadata."""
    return layers.find_fanout_titles(
        silver_revenue_clean(spark, folder), _read_valid_responses(spark, folder)
    )


def box_office_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each movie's box office total with the sum of its daily reports."""
    return layers.reconcile_box_office(
        silver_revenue_clean(spark, folder), silver_movies_clean(spark, folder)
    )


def unmatched_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Find titles excluded from the fact table due to missing metadata, ranked by revenue."""
    dataset = Dataset(spark, folder)
    return matching.find_unmatched_titles(
        dataset.bronze_revenue(), dataset.bronze_movies()
    )


def wrong_match_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Find titles that were probably matched to the wrong movie's metadata."""
    return matching.find_suspect_matches(
        silver_revenue_clean(spark, folder), _read_valid_responses(spark, folder)
    )


def near_title_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest metadata matches for misspelled titles, within an edit distance of two."""
    return matching.suggest_matches(
        silver_revenue_clean(spark, folder), _read_valid_responses(spark, folder)
    )


def title_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster movie ids that share titles so they can be reviewed together."""
    return matching.cluster_movie_ids(_read_valid_responses(spark, folder))


def distributor_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distributor chosen for each title, with counts that show conflicting reports."""
    return distributors.resolve_title_distributors(silver_revenue_clean(spark, folder))


def distributor_name_unification(spark: SparkSession, folder: str) -> DataFrame:
    """Map each distributor spelling to its canonical company name."""
    return distributors.normalize_distributors(Dataset(spark, folder).bronze_revenue())
