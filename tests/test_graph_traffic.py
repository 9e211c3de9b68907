"""Tests that graph algorithms do not rebroadcast their full state on every iteration."""

from __future__ import annotations

import pytest

from namesieve.graph import communities, exposure
from namesieve.runtime import BROADCAST_BYTES
from tests.support import configured, frame
from tests.test_graphs import EDGES_SCHEMA, build_network

PAIRS = [(f"a{n:03}", f"b{n:03}") for n in range(200)]

# The limit allows one broadcast of the full node state, but not one per iteration.
BROADCAST_LIMIT_CONF = {BROADCAST_BYTES.key: "40000"}


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    """Return a helper that captures the query plans of DataFrames a given function materializes."""

    def capture_plans(module, func_name) -> list[str]:
        plans, original = [], getattr(module, func_name)

        def record_plan(df):
            df.explain()
            plans.append(capsys.readouterr().out)
            return original(df)

        monkeypatch.setattr(module, func_name, record_plan)
        return plans

    return capture_plans


def test_community_detection_iterations_share_one_broadcast_limit(spark, stored_plans):
    sweep_plans, state_plans = (
        stored_plans(communities, name) for name in ("scratch_table", "measure")
    )
    with configured(spark, BROADCAST_LIMIT_CONF):
        edges_df = frame(spark, EDGES_SCHEMA, [(*pair, 1.0) for pair in PAIRS])
        labels = dict(communities.find_communities(edges_df).collect())
    assert (
        all(labels[a] == labels[b] for a, b in PAIRS)
        and len(set(labels.values())) == 200
    )
    assert sweep_plans and "Broadcast" not in "".join(sweep_plans + state_plans)


def test_risk_propagation_iterations_share_one_broadcast_limit(spark, stored_plans):
    network = build_network(spark, PAIRS * 2, {"a000": "party"})
    plans = stored_plans(exposure, "checkpoint")
    with configured(spark, BROADCAST_LIMIT_CONF):
        scores = (
            exposure.propagate_risk(network, passes=8).filter("score > 0").collect()
        )
    assert sorted(row.entity_norm for row in scores) == ["a000", "b000"]
    assert sum(row.score for row in scores) == pytest.approx(1)
    _members_plan, _nodes_plan, *iteration_plans = plans
    assert iteration_plans and "Broadcast" not in "".join(iteration_plans)
