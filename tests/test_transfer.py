"""The comparison of fitted and unfitted forecasters, on planted series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from loadcast.plans import evaluation

T0 = dt.datetime(2017, 1, 1)


def test_validation_reports_perplexity_of_stored_logits(spark, small_root):
    rows = {(r["model"], r["metric"]): r["value"] for r in evaluation.validation_evaluation(spark, small_root).collect()}
    assert rows["token_tfm", "perplexity"] == pytest.approx(math.exp(rows["token_tfm", "cross_entropy"]))
    assert ("gauss_avg", "gaussian_nll") in rows
