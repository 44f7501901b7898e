"""Household segmentation using k-means on binary features.

Eight features give 256 possible bitmasks. Spark counts the households per bitmask, and clustering the bitmasks
weighted by those counts is equivalent to clustering the households.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, shiftright, when

from hearthroll.functions.constants import constant
from hearthroll.layout import HOUSEHOLDS, PRIVATE
from hearthroll.session import materialize
from hearthroll.sources.census import Census

# Codes that set each flag: phone, computer, fixed and mobile internet, homeowner, wood heating, one person, rural.
SEGMENT_FEATURES = {
    "p15a_serv_tel_movil": (1,),
    "p15b_serv_compu": (1,),
    "p15d_serv_internet_fija": (1,),
    "p15e_serv_internet_movil": (1,),
    "p12_tenencia_viv": (1, 2),
    "p14_comb_calefaccion": (3,),
    "tipologia_hogar": (1,),
    "area": (2,),
}
_STARTS, _MAX_STEPS = 100, 100


def household_segments(
    spark: SparkSession, folder: str, *, segments: int = 6
) -> DataFrame:
    """Return each private household's eight features and its segment, numbered from 0 by descending size."""
    households = Census(spark, folder).units(
        HOUSEHOLDS, "tipo_operativo", *SEGMENT_FEATURES
    )
    flags = [col(name).isin(*codes) for name, codes in SEGMENT_FEATURES.items()]
    bitmask = sum(when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags))
    encoded = materialize(
        households.filter(col("tipo_operativo") == PRIVATE).select(
            *HOUSEHOLDS.key, bitmask.alias("pattern")
        )
    )

    counts = dict(sorted(encoded.groupBy("pattern").count().collect()))
    points = (
        np.array(list(counts), dtype=int)[:, None] >> np.arange(len(SEGMENT_FEATURES))
    ) & 1
    weights = np.array(list(counts.values()), dtype=float)
    segment_by_mask = dict(
        zip(counts, weighted_kmeans(points, weights, segments).tolist())
    )
    segment_lookup = constant(
        [segment_by_mask.get(mask) for mask in range(1 << len(SEGMENT_FEATURES))],
        "array<int>",
    )
    features = array(
        *(shiftright("pattern", bit) % 2 for bit in range(len(SEGMENT_FEATURES)))
    )
    return encoded.select(
        *HOUSEHOLDS.key,
        features.alias("rasgos"),
        segment_lookup[col("pattern")].alias("segmento"),
    )


def weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the cluster label of each distinct point, using the best of many seeded k-means++ initialisations.

    Clusters are numbered by descending total weight.
    """
    if len(points) <= k:
        labels = np.arange(len(points))
    else:
        rng = np.random.default_rng(0)
        runs = (
            _run_lloyd(points, weights, _init_centroids(points, weights, k, rng))
            for _ in range(_STARTS)
        )
        _, labels = min(runs, key=lambda run: run[0])
    return np.argsort(np.argsort(-np.bincount(labels, weights), kind="stable"))[labels]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroid_indices, sampling_weights = [], weights
    for _ in range(k):
        centroid_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[centroid_indices]
        ).min(axis=1)
    return points[centroid_indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm, stopping before any cluster becomes empty. Return the weighted inertia and labels."""
    new_labels = _squared_distances(points, centroids).argmin(axis=1)
    for _ in range(_MAX_STEPS):
        labels = new_labels
        member_weights = (labels == np.arange(len(centroids))[:, None]) * weights
        distances = _squared_distances(
            points, member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        )
        new_labels = distances.argmin(axis=1)
        if (new_labels == labels).all() or len(set(new_labels)) < len(centroids):
            break
    return float(weights @ distances[np.arange(len(points)), labels]), labels
