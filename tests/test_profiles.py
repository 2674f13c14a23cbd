"""Tests for risk profile clustering, with brute-force reference helpers."""

import math

import numpy as np
import pytest

from aftermath import schemas
from aftermath.model import kmeans, stored_profiles
from aftermath.model.impact_space import build_impact_points
from aftermath.operators.profiles import name_profiles
from aftermath.schemas import LOSS, PROFILE_ID, PROFILE_NAME, USERS
from tests.made_up import make_incident
from tests.support import make_dataframe, records, table_rows


def load_valid_impact_rows(data_dir: str) -> list[dict]:
    rows = table_rows(data_dir, "incidents")
    non_null_rows = [row for row in rows if None not in (row[LOSS], row[USERS])]
    return [
        row for row in non_null_rows if 0 <= row[LOSS] < math.inf and row[USERS] >= 0
    ]


def standardise_log_features(rows: list[dict]) -> np.ndarray:
    log_features = np.log1p([[row[LOSS], row[USERS]] for row in rows])
    return (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)


def compute_squared_distances(points: np.ndarray, centres) -> np.ndarray:
    return ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)


def compute_within_cluster_sse(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in set(labels)
    )


def create_impact_df(spark, pairs, profile_ids=()):
    rows = [
        make_incident(n, **{LOSS: loss, USERS: users})
        for n, (loss, users) in enumerate(pairs)
    ]
    for row, profile_id in zip(rows, profile_ids):
        row[PROFILE_ID] = profile_id
    return make_dataframe(
        spark, rows, schemas.CLUSTERED_INCIDENTS if profile_ids else schemas.INCIDENTS
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [],
        [(0.1, 5)] * 7,
        [(0.1, 5)] * 7 + [(0.1, 900)] * 2 + [(0.1, 6)],
        [(1.0, 10), (1.0001, 10), (1.0002, 10), (1.0003, 10), (1e9, 10**9)],
        [(1.0, 10**6), (1.0, 10**6 + 1), (1.0, 10**6 + 2)] * 50 + [(1e9, 0)],
    ],
)
def test_fits_four_profiles_unless_fewer_distinct_points(spark, pairs):
    assigned = records(kmeans.fit_profiles(create_impact_df(spark, pairs))[0])
    assert len(assigned) == len(pairs)
    assert {row[PROFILE_ID] for row in assigned} == set(range(min(4, len(set(pairs)))))
    assert len({(row[LOSS], row[USERS], row[PROFILE_ID]) for row in assigned}) == len(
        set(pairs)
    )


def test_cluster_assignment_is_independent_of_partitioning(spark, small_dir):
    incidents_df = spark.read.parquet(f"{small_dir}/incidents.parquet")
    baseline, repartitioned = (
        dict(kmeans.fit_profiles(df)[0].select("incident_id", PROFILE_ID).collect())
        for df in (incidents_df, incidents_df.repartition(5))
    )
    assert baseline == repartitioned


def test_incidents_are_unassigned_without_valid_stored_profiles(spark):
    incidents_df = create_impact_df(spark, [(1.0, 1), (2.0, 2)])
    profiles_df = make_dataframe(spark, [{PROFILE_ID: 1}], schemas.CLUSTER_PROFILES)
    assigned_df = stored_profiles.assign_to_stored_profiles(incidents_df, profiles_df)
    assert sorted(map(tuple, assigned_df.collect())) == [
        (0, None, None, None),
        (1, None, None, None),
    ]
    assert stored_profiles.refine_stored_profiles(
        incidents_df, profiles_df, passes=2
    ).isEmpty()


def test_equal_means_are_labelled_high_despite_floating_point_error(spark):
    clustered_df = create_impact_df(
        spark, [(0.1, 3)] * 40, profile_ids=[1] * 3 + [2] * 10 + [3] * 27
    )
    names = {row[PROFILE_NAME] for row in records(name_profiles(clustered_df))}
    assert names == {"High loss, high reach"}


@pytest.mark.parametrize(
    ("pairs", "profile_ids"),
    [
        ([(1.0, 1), (9.0, 9)], [1, 1]),
        ([(0.1, 3)] * 10 + [(7.0, 8)], [1] * 3 + [2] * 7 + [3]),
    ],
)
def test_undefined_silhouette_defaults_to_zero(spark, pairs, profile_ids):
    result = stored_profiles.profile_silhouette(
        create_impact_df(spark, pairs, profile_ids)
    ).collect()
    assert {(row.mean_silhouette, row.misplaced_count) for row in result} == {(0.0, 0)}


def test_centres_converge_from_seeds_to_cluster_means(spark, monkeypatch):
    points_df, _ = build_impact_points(
        create_impact_df(spark, [(1.0, 1), (2.0, 2), (900.0, 800), (990.0, 900)])
    )
    monkeypatch.setattr(
        kmeans, "_starting_centres", lambda *_: [(-3.0, -3.0), (3.0, 3.0)]
    )
    coordinates = np.array(sorted(points_df.select("x", "y").collect()))
    centres = kmeans.fit_clusterings(points_df, [2])[2].centres
    assert np.allclose(
        centres, [coordinates[:2].mean(axis=0), coordinates[2:].mean(axis=0)]
    )

    monkeypatch.setattr(kmeans, "_MAX_PASSES", 1)
    with pytest.warns(UserWarning, match="did not settle"):
        kmeans.fit_clusterings(points_df, [2])
