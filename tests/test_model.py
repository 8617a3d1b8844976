"""The radiation model beats the mean predictor on held-out readings by a wide margin."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tableshape.plans import models
from tableshape.sources.tables import read_table


@pytest.mark.parametrize("lot_rows", [models.LOT_ROWS, 5_000])
def test_radiation_model_error_law(spark, monkeypatch, lot_rows):
    monkeypatch.setattr(models, "LOT_ROWS", lot_rows)
    root = data_dir("sf0.01")
    readings = read_table(spark, root, "readings").dropDuplicates(["reading_id"])
    labelled = readings.where(F.col("Radiation").isNotNull())
    held = labelled.where(F.col("reading_id") % models.HELD_OUT_MODULUS == 0)
    mean_train = (labelled.where(F.col("reading_id") % models.HELD_OUT_MODULUS != 0)
                  .agg(F.avg("Radiation")).first()[0])
    pred = models.radiation_model(spark, root)
    assert pred.where("predicted_radiation IS NULL").count() == 0
    scored = held.join(pred, "reading_id")
    assert scored.count() == held.count() == pred.count()
    err = scored.agg(F.sqrt(F.avg((F.col("predicted_radiation") - F.col("Radiation")) ** 2)),
                     F.sqrt(F.avg((F.lit(mean_train) - F.col("Radiation")) ** 2))).first()
    assert err[0] <= 0.6 * err[1], err
