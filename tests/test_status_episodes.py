"""Status episodes are the same however time is cut into blocks."""

import random

import pytest

from millwright.operators.machines import status_episodes


def episodes(rows, silence):
    """The rule in plain Python over (machine, status, time, processed, id)."""
    found = []
    for machine in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == machine), key=lambda r: r[2:])
        parts = []
        for _, status, time, *_ in own:
            if parts and parts[-1][0] == status and time - parts[-1][2] <= silence:
                parts[-1][2:] = [time, parts[-1][3] + 1]
            else:
                parts.append([status, time, time, 1])
        nexts = [p[1] for p in parts[1:]] + [None]
        found += [(machine, *p, None if n is None else n - p[2]) for p, n in zip(parts, nexts, strict=True)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block", [1, 7, 60, 100_000])
def test_episodes_across_blocks(spark, block):
    pick = random.Random(block)
    rows = [
        (f"m{pick.randrange(3)}", pick.choice(["run", "run", "run", "idle", None]), pick.randrange(400) * pick.choice([1, 1, 5]), pick.randrange(3), str(i))
        for i in range(600)
    ]
    readings = spark.createDataFrame(rows, "machine_id string, status string, timestamp int, processing_timestamp int, record_id string")
    found = [
        (r.machine_id, r.status, int(r.started_at.timestamp()), int(r.ended_at.timestamp()), r.readings, r.gap_seconds)
        for r in status_episodes(readings, 9, block).collect()
    ]
    assert sorted(found, key=str) == episodes(rows, 9)
