"""Saved zone models are replaced, not added to."""

from __future__ import annotations

from zonal.operators.kmeans import KMeansModel
from zonal.sources.models import load_model, read_saved_models, save_model


def test_a_second_save_replaces_the_model_for_every_reader(spark, scratch_dir):
    for k in (3, 2):
        model = KMeansModel(("x", "y"), tuple((float(i), 0.5) for i in range(k)), passes=k, converged=True)
        save_model(spark, model, "mine", scratch_dir)
        for table in (read_saved_models(spark, scratch_dir), spark.read.parquet(scratch_dir)):
            assert table.count() == k
            assert load_model(table, "mine") == model
