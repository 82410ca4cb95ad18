"""Promote a retrained model when label agreement is critical; otherwise keep using the saved model."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from patronscope.functions.geometry import SCALED_FEATURE_COLUMNS, FEATURES
from patronscope.functions.status import DEFAULT_THRESHOLDS, Thresholds
from patronscope.operators.agreement import agreement_with_reference
from patronscope.operators.kmeans import DEFAULT_NUM_CLUSTERS
from patronscope.plans.segmenting import fit_model
from patronscope.sources.references import ReferenceStore, Segmentation

log = logging.getLogger(__name__)


def retrain_if_degraded(
    customers: DataFrame,
    run_date: date,
    output: str,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    saved: Segmentation | None = None,
) -> DataFrame:
    """Fit a candidate model and publish it as the reference if its ARI against ``saved`` is critical or unavailable.

    ``saved`` defaults to the reference that was current under ``output`` before the run date, so a rerun reaches
    the same decision. Returns each customer's label from the candidate, saved and selected models.
    """
    period = run_date.isoformat()
    references = ReferenceStore(customers.sparkSession, f"{output}/reference")
    saved = saved or references.current(before=period)
    model = fit_model(
        customers,
        period,
        clusters,
        features=saved.model.features if saved else FEATURES,
    )
    candidate_labels = model.label(customers)

    ari = (
        agreement_with_reference(saved.customers, candidate_labels)[1]
        if saved
        else None
    )
    should_promote = ari is None or ari < thresholds.ari_critical
    if should_promote:
        log.warning(
            "Label agreement is %s; published %s.",
            ari,
            references.publish(Segmentation(model, candidate_labels)),
        )

    labelled = candidate_labels.drop(*SCALED_FEATURE_COLUMNS).withColumnRenamed(
        "cluster_kmeans", "fresh_cluster"
    )
    labelled = (
        saved.model.label(labelled)
        if saved
        else labelled.selectExpr("*", "int(NULL) AS cluster_kmeans")
    )
    return labelled.selectExpr(
        "customer_id", "fresh_cluster", "cluster_kmeans AS saved_cluster"
    ).withColumns(
        {
            "ari": lit(ari).cast("double"),
            "retrained": lit(should_promote),
            "cluster_no": col("fresh_cluster" if should_promote else "saved_cluster"),
            "model_period": lit(period if should_promote else saved.model.period),
        }
    )
