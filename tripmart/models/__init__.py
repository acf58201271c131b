"""Models of fares, distances, durations and demand, trained by aggregation over all trips."""

from tripmart.models.anomalies import trip_anomaly_scores
from tripmart.models.clusters import trip_clusters
from tripmart.models.durations import duration_prediction
from tripmart.models.forecast import demand_forecast
from tripmart.models.tariffs import (
    distance_imputation,
    fare_prediction,
    robust_tariff_fit,
)

__all__ = [
    "demand_forecast",
    "distance_imputation",
    "duration_prediction",
    "fare_prediction",
    "robust_tariff_fit",
    "trip_anomaly_scores",
    "trip_clusters",
]
