"""Helpers for reading scan and task metrics from the Spark event log."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def rows_scanned(spark):
    """Yield a counter of the rows scanned per file location by the block's jobs, populated on exit."""

    def get_log_size():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    def record_scan_locations(node):
        if node["nodeName"].startswith("Scan parquet"):
            rows_metric = next(
                metric
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            )
            locations[rows_metric["accumulatorId"]] = node["metadata"]["Location"]
        for child in node["children"]:
            record_scan_locations(child)

    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    start_offset = get_log_size()
    rows_by_location = Counter()
    locations = {}
    yield rows_by_location
    # Run a trivial job, since Spark flushes the event log when a job ends.
    spark.range(1).collect()
    with log_path.open("rb") as file:
        file.seek(start_offset)
        lines = file.read(get_log_size() - start_offset).splitlines()
    events = [
        json.loads(line)
        for line in lines
        if line.startswith(b'{"Event"') and line.endswith(b"}")
    ]
    for event in events:
        if "sparkPlanInfo" in event:
            record_scan_locations(event["sparkPlanInfo"])
    for event in events:
        for update in (
            event["Task Info"]["Accumulables"]
            if event["Event"] == "SparkListenerTaskEnd"
            else ()
        ):
            if update["ID"] in locations:
                rows_by_location[locations[update["ID"]]] += int(update["Update"])


@contextmanager
def task_metrics(spark):
    """Yield a list that is populated on exit with the metrics and ``stage`` ID of each task run in the block."""
    [log_path], tasks = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"), []

    def flush_event_log():
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()

    flush_event_log()
    start_offset = log_path.stat().st_size
    yield tasks
    flush_event_log()
    with log_path.open("rb") as file:
        file.seek(start_offset)
        end_events = [
            json.loads(line)
            for line in file
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
    tasks += [
        event["Task Metrics"] | {"stage": event["Stage ID"]}
        for event in end_events
        if "Task Metrics" in event
    ]


def shuffle_rows_per_stage(tasks):
    """Return the number of shuffle records written by each stage."""
    rows_by_stage = Counter()
    for task in tasks:
        rows_by_stage[task["stage"]] += task["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
    return list(rows_by_stage.values())


def count_scanned_rows(rows_by_location, table_name):
    return sum(
        row_count
        for location, row_count in rows_by_location.items()
        if f"/{table_name}" in location
    )
