"""Lloyd's k-means with given starting centers, on a plane.

The points stay distributed; only the k centers (the model) travel between
rounds.  The points are checkpointed once.  In each round every task assigns its
points to the nearest center under the current centers and under the previous ones
(ties to the lower center id), and adds up the positions, members and changed
assignments of each center, so that only these sums are shuffled.  Centers without
points stay where they are.  Because both assignments are computed from the
checkpointed points, the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.session import checkpoint_dir


_SUMS = "assigned long, sx double, sy double, n long, changed long"


def _center_sums(current: list[tuple[int, float, float]],
                 previous: list[tuple[int, float, float]] | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For batches of points: the sums of each center that has any of them."""
    now, before = sorted(current), previous and sorted(previous)

    def nearest(x: np.ndarray, y: np.ndarray, centers: list[tuple[int, float, float]]) -> np.ndarray:
        """Position of the nearest center; one center at a time, so memory does not grow with their number."""
        best, found = np.full(len(x), np.inf), np.zeros(len(x), dtype=np.int64)
        for position, (_, cx, cy) in enumerate(centers):
            d2 = (x - cx) * (x - cx) + (y - cy) * (y - cy)
            closer = d2 < best
            best[closer], found[closer] = d2[closer], position
        return found

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, y = batch["x"].to_numpy(), batch["y"].to_numpy()
            assigned = nearest(x, y, now)
            changed = assigned != nearest(x, y, before) if before else np.ones(len(x))
            add = lambda values: np.bincount(assigned, values, len(now))
            found = pd.DataFrame({"assigned": [center[0] for center in now], "sx": add(x), "sy": add(y),
                                  "n": np.bincount(assigned, minlength=len(now)), "changed": add(changed).astype(np.int64)})
            yield found[found["n"] > 0]
    return sums


def kmeans(points: DataFrame, centers: list[tuple[int, float, float]], x: str = "x", y: str = "y",
           max_rounds: int = 50) -> tuple[list[tuple[int, float, float, int]], int]:
    """Run until no assignment changes or ``max_rounds``.

    ``centers`` is ``[(id, x, y), ...]``.  Returns ``([(id, x, y, members)], rounds)``.
    """
    checkpoint_dir(points.sparkSession)
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).checkpoint().persist()
    current = list(centers)
    previous = None
    members = {cid: 0 for cid, _, _ in current}
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        stats = (pts.mapInPandas(_center_sums(current, previous), _SUMS).groupBy("assigned")
                 .agg((F.sum("sx") / F.sum("n")).alias("mx"), (F.sum("sy") / F.sum("n")).alias("my"),
                      F.sum("n").alias("n"), F.sum("changed").alias("changed"))
                 .collect())
        by_center = {r["assigned"]: r for r in stats}
        changed = sum(r["changed"] for r in stats)
        previous = current
        current = [(cid, by_center[cid]["mx"], by_center[cid]["my"]) if cid in by_center else (cid, cx, cy)
                   for cid, cx, cy in current]
        members = {cid: (by_center[cid]["n"] if cid in by_center else 0) for cid, _, _ in current}
        if changed == 0:
            break
    pts.unpersist()
    return [(cid, cx, cy, members[cid]) for cid, cx, cy in current], rounds
