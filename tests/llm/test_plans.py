"""Filters on computed columns must not repeat the computation at the scan."""

from __future__ import annotations

import numpy as np
import pytest

from tallyframe.llm import quality_rules, site_quality


@pytest.mark.parametrize("judged", [
    lambda docs: quality_rules.judge(docs),
    lambda docs: site_quality.assess(docs, site_quality.QualityModel(np.ones(len(site_quality.FEATURES) + 1))),
])
def test_filter_on_verdict_stays_above_the_features(documents, judged):
    plan = judged(documents([(1, "a b c")])).where("kept")._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in "".join(line for line in plan.split("+- ") if line.startswith("Filter"))
