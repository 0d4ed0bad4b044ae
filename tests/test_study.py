"""End-to-end tests for the study: reports, reruns, and full-size model accuracy."""

import json

import numpy as np
import pytest
from mergecast.plans import evaluation


def test_full_size_out_of_fold_probabilities_are_calibrated(spark, large_export):
    predictions = evaluation.out_of_fold_predictions(spark, large_export).toPandas()
    probability_bins = [
        bin_df
        for _, bin_df in predictions.groupby(predictions.probability // 0.1)
        if len(bin_df) >= 1000
    ]
    assert len(probability_bins) >= 5
    for bin_df in probability_bins:
        assert bin_df.is_merged.mean() == pytest.approx(
            bin_df.probability.mean(), abs=0.06
        )
