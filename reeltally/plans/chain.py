"""The end-to-end pipeline from uploaded files to the ranking, as one job."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from reeltally.plans.fetch import FAILED, FetchResult, fetch_metadata
from reeltally.plans.gold import build_gold
from reeltally.plans.ingest import LoadResult, load_revenue_files
from reeltally.plans.silver import build_silver
from reeltally.sources.service import MetadataService
from reeltally.sources.uploads import UploadFolder
from reeltally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("load", "fetch", "silver", "gold")


@dataclass
class PipelineRun:
    """The status (``succeeded``, ``failed`` or ``not_run``) and output of each stage."""

    stages: dict[str, str] = field(
        default_factory=lambda: dict.fromkeys(STAGES, "not_run")
    )
    load: LoadResult | None = None
    fetch: FetchResult | None = None
    ranking: DataFrame | None = None

    @property
    def succeeded(self) -> bool:
        return all(status == "succeeded" for status in self.stages.values())


def build_layers(warehouse: Warehouse, label: str | None = None) -> DataFrame:
    """Build silver and then gold from the current bronze data, and return the ranking view."""
    build_silver(warehouse, label)
    return build_gold(warehouse, label)


def run_pipeline(
    warehouse: Warehouse,
    uploads: UploadFolder,
    service: MetadataService,
    label: str | None = None,
) -> PipelineRun:
    """Load files, fetch metadata, build silver and build gold, in that order.

    A fetch stopped by the service is not a failure: the layers are built from the responses so far.
    A failed fetch aborts the pipeline, as does any exception, which propagates. In both cases,
    completed writes are kept and the next run resumes from storage. Retry with the same ``label``
    so that completed merges don't insert their null-key rows again.
    """
    run = PipelineRun()

    def run_stage(name, job, argument):
        run.stages[name] = "failed"
        result = job(warehouse, argument)
        run.stages[name] = "succeeded"
        return result

    try:
        run.load = run_stage("load", load_revenue_files, uploads)
        run.fetch = run_stage("fetch", fetch_metadata, service)
        if run.fetch.outcome == FAILED:
            run.stages["fetch"] = "failed"
        else:
            run_stage("silver", build_silver, label)
            run.ranking = run_stage("gold", build_gold, label)
    finally:
        log.log(
            logging.INFO if run.succeeded else logging.ERROR,
            "chain ended: %s",
            run.stages,
        )
    return run
