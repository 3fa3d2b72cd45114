from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clientela.functions.dates import Period
from clientela.session import map_concurrently
from clientela.sources.control import collect_bounded, build_date_spine
from clientela.sources.workspace import (
    StagingArea,
    job_folder,
    materialize,
    get_shared_folder,
)
from tests.comparison import rows


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert rows(materialized_df) == [(0,), (1,), (2,)]


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_staging_area_cleans_up_only_its_own_data_on_error(spark):
    unrelated_df = materialize(spark.range(1))
    with pytest.raises(KeyError), StagingArea(spark) as staging:
        _, metrics = staging.keep_and_measure(spark.range(5), greatest=F.max("id"))
        assert metrics == {"greatest": 4}
        assert Path(staging.folder).exists()
        raise KeyError
    assert not Path(staging.folder).exists()
    assert unrelated_df.count() == 1


def test_job_folder_cleans_up_only_its_own_results_on_exit(spark):
    existing_df = materialize(spark.range(1))
    with job_folder(spark) as folder:
        results = map_concurrently(
            spark, lambda count: materialize(spark.range(count)), [1, 2]
        )
        assert all(folder in path for result in results for path in result.inputFiles())
    assert not Path(folder).exists()
    assert existing_df.count() == materialize(existing_df).count() == 1


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")


def test_date_spine_includes_start_and_end_dates(spark):
    months_df = build_date_spine(
        spark, Period(date(2025, 12, 1), date(2026, 2, 1)), "month", "month"
    )
    assert rows(months_df) == [
        (date(2025, 12, 1),),
        (date(2026, 1, 1),),
        (date(2026, 2, 1),),
    ]
