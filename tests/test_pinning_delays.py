"""Delays per storage peer against a plain calculation over the same exports."""

import os
from collections import defaultdict
from statistics import median

import pyarrow.parquet as pq
import pytest

from docferry.plans.usage import medians, pinning_delays


def plain_delays(folder):
    versions = defaultdict(set)
    for row in pq.read_table(f"{folder}/pin_docs.parquet").to_pylist():
        versions[row["ref_id"]].add((row["ts"], row["data_status"] or "", row["data_location_id"]))
    names = {}
    for row in sorted(pq.read_table(f"{folder}/pin_location_docs.parquet").to_pylist(), key=lambda r: r["ts"]):
        names[row["ref_id"]] = row["data_peerName"]
    peers = defaultdict(list)
    for rows in versions.values():
        rows = sorted(rows, key=lambda r: r[0])
        pinned = [ts for ts, status, _ in rows if status == "Pinned"]
        peers[rows[-1][2]].append((rows[-1][1], (pinned[0] - rows[0][0]).total_seconds() if pinned else None))
    found = {}
    for peer, pins in peers.items():
        delays = [delay for _, delay in pins if delay is not None]
        found[peer and int(peer)] = (
            names.get(peer), len(pins), len(delays), sum(s == "PinError" for s, _ in pins),
            sum(s in ("PinQueued", "Pinning") for s, _ in pins),
            pytest.approx(median(delays)) if delays else None, pytest.approx(max(delays)) if delays else None,
        )
    return found


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_delays_equal_a_plain_calculation(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    if not os.path.isdir(folder):
        pytest.skip("this folder has no such tables")
    rows = pinning_delays(spark, folder).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == plain_delays(folder) and len({row[0] for row in rows}) == len(rows)


def test_medians_of_groups(spark):
    groups = {1: [5], 2: [1, 2], 3: [9, 1, 1, 30], None: [7, 7, 100, 8, -4]}
    rows = [(group, value) for group, values in groups.items() for value in values]
    found = medians(spark.createDataFrame(rows, "g bigint, v bigint"), "g", "v", 10).collect()
    assert {row[0]: row[1] for row in found} == {group: median(values) for group, values in groups.items()}
