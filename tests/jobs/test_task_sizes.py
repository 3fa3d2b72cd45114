"""Task sizing tests: jobs with high-cardinality grouping keys use more tasks on larger inputs, with the same results."""

import re
import uuid
from collections import Counter
from datetime import date, timedelta

import pytest
from clientela.sources import task_sizes

LINES, TASKS = 600, 20
SPLIT = "spark.sql.files.maxPartitionBytes"
SHUFFLED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def sales(tables):
    """Two months of synthetic purchases, skewed so that the first customer has a third of the lines."""
    days = [date(2026, 2, 28) - timedelta(n % 45) for n in range(LINES)]
    process_date = date(2026, 2, 1)
    buyers = [
        {"id": f"c{n % 50 if n % 3 else 0}", "transaction_date": day}
        for n, day in enumerate(days)
    ]
    lines = [
        {
            "company_id": "010",
            "transaction_id": f"t{n // 2}",
            "place_id": f"s{n % 4}",
            "product_item_id": f"p{n % 7}",
        }
        | {
            "product_item_amount": f"{n}.50",
            "product_item_gross_amount": str(n),
            "process_date": process_date,
            **buyer,
        }
        for n, buyer in enumerate(buyers)
    ]
    base_row = {"company_id": "010", "process_date": process_date}
    labels = [
        dict.fromkeys(("brand_name", "jq1_value", "jq2_value"), f"L{n % 3}")
        for n in range(6)
    ]
    return tables(
        ticket_lines=lines,
        product_snapshots=[
            base_row | attrs | {"product_item_id": f"p{n}"}
            for n, attrs in enumerate(labels)
        ],
        place_snapshots=[
            base_row | {"place_id": f"s{n}", "region": f"R{n % 2}"} for n in range(3)
        ],
        terminal_snapshots=[
            buyer | {"snapshot_date": buyer["transaction_date"]} for buyer in buyers
        ],
    )


def run_with_task_counts(spark, action):
    """Run ``action`` and return its result along with the task count of each stage it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return result, [info.numTasks for info in map(tracker.getStageInfo, stages) if info]


def test_partition_sizes_are_only_lowered_and_are_restored_on_exit(spark, set_conf):
    set_conf({SPLIT: "1GB", SHUFFLED: "16k"})
    with task_sizes.small_tasks(spark.range(task_sizes.ROWS_PER_TASK)) as is_multi_task:
        assert not is_multi_task and spark.conf.get(SPLIT) == "1GB"
    with task_sizes.small_tasks(
        spark.range(task_sizes.ROWS_PER_TASK + 1)
    ) as is_multi_task:
        assert is_multi_task and [
            int(spark.conf.get(name)) for name in (SPLIT, SHUFFLED)
        ] == [8 * 2**20, 16 * 2**10]
    assert [spark.conf.get(name) for name in (SPLIT, SHUFFLED)] == ["1GB", "16k"]


def test_bucketed_write_spreads_months_across_tasks_with_one_file_per_month_and_bucket(
    frame, warehouse
):
    months = [date(2025, month, 1) for month in range(1, 13)]
    table = warehouse.customer_table("history")
    history_df = frame(
        [(f"c{n}", month) for n in range(200) for month in months],
        "id string, process_date date",
    )
    assert table.replace_partitions(
        history_df, [(month,) for month in months]
    ).rows == 200 * len(months)
    file_keys = [
        re.search(r"=([\d-]+)/part-(\d+)-.*_(\d+)\.c", file).groups()
        for file in table.read().inputFiles()
    ]
    assert (
        len({(month, bucket) for month, _, bucket in file_keys})
        == len(file_keys)
        == len(months) * table.buckets
    )
    assert max(Counter(task for _, task, _ in file_keys).values()) < len(months)
    assert table.read().filter("id = 'c7'").count() == len(months)
