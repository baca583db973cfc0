"""Organ-failure scores, compared with SQL over all rows."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from wardflow.plans import severity


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_scores_match_their_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    scores = severity.build_organ_failure_scores(spark, data)
    assert assert_same_rows(scores, data, severity.ORGAN_FAILURE_SQL) > 50
    highest = scores.groupBy().max(*severity.SCORES).first()
    assert min(highest) >= 2
