"""Check that approximate aggregates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from aftermath.queries.dashboard import approx_impact_quantiles, approx_scenario_counts
from aftermath.schemas import DIMENSIONS, HOURS, LOSS, USERS, YEAR
from tests.support import index_by_key, records, table_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in table_rows(data_dir, "incidents"):
        for measure in (LOSS, USERS, HOURS):
            if (
                None not in (row["attack_type"], row[measure])
                and 0 <= row[measure] < math.inf
            ):
                values_by_group[row["attack_type"], measure].append(row[measure])

    estimates = records(approx_impact_quantiles(spark, data_dir))
    assert len(estimates) == 3 * len(values_by_group)
    for row in estimates:
        values = sorted(values_by_group[row["attack_type"], row["measure"]])
        min_rank = bisect_left(values, row["estimate"]) + 1
        max_rank = bisect_right(values, row["estimate"])
        tolerance = 0.001 * len(values) + 1
        assert row["value_count"] == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row["percentile"] * len(values) / 100
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("is_huge", [False, True])
def test_scenario_counts_are_within_five_percent(spark, request, data_dir, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    scenarios_by_year = defaultdict(list)
    for row in table_rows(data_dir, "incidents"):
        if all(row[name] is not None for name in (YEAR, *DIMENSIONS)):
            scenarios_by_year[row[YEAR]].append(
                tuple(row[name].strip() for name in DIMENSIONS)
            )

    estimates = index_by_key(approx_scenario_counts(spark, data_dir), YEAR)
    cumulative_scenarios = set()
    assert estimates.keys() == scenarios_by_year.keys()
    for year, scenarios in sorted(scenarios_by_year.items()):
        cumulative_scenarios.update(scenarios)
        assert estimates[year] == {
            YEAR: year,
            "incident_count": len(scenarios),
            "scenario_count": pytest.approx(len(set(scenarios)), rel=0.05, abs=2),
            "cumulative_scenario_count": pytest.approx(
                len(cumulative_scenarios), rel=0.05, abs=2
            ),
        }
