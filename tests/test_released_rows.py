"""Tests for releasing a fit's disk storage before the next fit or forecast."""

import pytest

from shelfcast import Boosting
from shelfcast.model.study import Study
from shelfcast.settings import DEFAULTS

SINGLE_SPLIT_PARAMS = Boosting(max_rounds=1, patience=None, max_leaves=2)


def test_study_release_does_not_delete_input_data(spark, out_dir):
    spark.range(3).write.parquet(out_dir)
    Study(spark.read.parquet(out_dir), DEFAULTS).release()
    assert spark.read.parquet(out_dir).count() == 3
