"""K-means (Lloyd's algorithm) expressed as DataFrame passes.

Centres are ``k`` small vectors held on the driver (k x features numbers);
each pass assigns every row to its nearest centre with a column expression
(no join, no Python UDF) and recomputes the centres as a grouped mean, an
aggregate Spark combines map-side.  The same aggregate counts the rows whose
centre changed with the previous update, so each pass is one job; iteration
stops when an update moves no row, so every row is nearest to the mean of
its own cluster.

Initial centres are chosen by farthest-point traversal from the row with the
largest first feature, which gives ``k`` distinct centres whenever the data
holds ``k`` distinct vectors.  A cluster that empties is re-seeded with the
row farthest from its current centre.  Ties go to the lowest cluster number,
so equal vectors always share a cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import ensure_checkpoint_dir


def _sq_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    total = F.lit(0.0)
    for name, value in zip(features, centre):
        diff = F.col(name) - F.lit(float(value))
        total = total + diff * diff
    return total


def assign(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre, the lowest index on ties."""
    distances = [_sq_distance(features, c) for c in centres]
    best = F.lit(0)
    best_distance = distances[0]
    for i in range(1, len(centres)):
        closer = distances[i] < best_distance
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_distance = F.when(closer, distances[i]).otherwise(best_distance)
    return best


def _nearest_distance(features, centres) -> Column:
    return F.least(*[_sq_distance(features, c) for c in centres]) if len(centres) > 1 else _sq_distance(
        features, centres[0]
    )


def _vector(row, features) -> list[float]:
    return [float(row[f]) for f in features]


def farthest_point_centres(points: DataFrame, features: Sequence[str], k: int) -> list[list[float]]:
    """``k`` starting centres by farthest-point traversal (one pass per centre)."""
    order = [F.col(f).desc() for f in features]
    first = points.orderBy(*order).select(*features).first()
    if first is None:
        return []
    centres = [_vector(first, features)]
    while len(centres) < k:
        far = points.select(*features, _nearest_distance(features, centres).alias("__d")).agg(
            F.max_by(F.struct(*features), F.col("__d")).alias("p"), F.max("__d").alias("d")
        ).first()
        if far.d is None or far.d <= 0:
            break
        centres.append(_vector(far.p, features))
    return centres


def _reseed(points: DataFrame, features: list[str], centres: list) -> list[float] | None:
    """The row farthest from its nearest centre, or None when every row sits on one."""
    far = points.select(*features, _nearest_distance(features, centres).alias("__d")).agg(
        F.max_by(F.struct(*features), F.col("__d")).alias("p"), F.max("__d").alias("d")
    ).first()
    if far.d is None or far.d <= 0:
        return None
    return _vector(far.p, features)


def kmeans(
    points: DataFrame, features: Sequence[str], k: int = 4
) -> tuple[DataFrame, list]:
    """Cluster ``points`` on ``features``; return (rows with ``cluster``, centres).

    Passes go on until no row moves.  Centres that come back while rows still
    move would repeat for ever, which raises ``RuntimeError``.  An empty input
    gives no rows and no centres.
    """
    features = list(features)
    ensure_checkpoint_dir(points.sparkSession)
    points = points.checkpoint(eager=True)
    centres = farthest_point_centres(points, features, k)
    previous = None
    seen = set()
    while centres:
        current = assign(features, centres)
        aggs = [F.avg(f).alias(f) for f in features]
        if previous is not None:
            # Rows whose centre changed with the last update, counted in the
            # same pass that computes the new means.
            aggs.append(F.count_if(assign(features, previous) != current).alias("__moved"))
        stats = points.groupBy(current.alias("__c")).agg(*aggs).collect()
        if previous is not None and sum(r["__moved"] for r in stats) == 0:
            # The last update moved no row, so the means are the centres.
            break
        if repr(centres) in seen:
            raise RuntimeError("k-means doesn't settle: the same centres came back while rows still move")
        seen.add(repr(centres))
        means = {r["__c"]: _vector(r, features) for r in stats}
        updated = [means.get(i, centre) for i, centre in enumerate(centres)]
        for i in range(len(centres)):
            if i not in means:
                seed = _reseed(points, features, updated)
                if seed is not None:
                    updated[i] = seed
        previous, centres = centres, updated
    cluster = assign(features, centres) if centres else F.lit(None)
    return points.withColumn("cluster", cluster.cast("int")), centres
