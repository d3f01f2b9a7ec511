"""Radius counts between points, and the grid density proxy.

The radius count never lists all neighbour pairs.  Points become Earth-centred
x, y, z in metres, and identical points with equal category collapse into one
weighted row.  Space is cut into cubes of edge 4r.  One task takes the probe
points of a cube and the points within r of the cube; a crowded cube is dealt to
several tasks, each with a part of both.

A task lays its points out in narrow bands.  Where a band crosses the ball of a
probe, the points between two bounds are surely inside and count by a running
sum; only the few near the ball's edge are tested one by one by chord length.  So
the rows that are shuffled and written grow with the points, not with the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.geo import ecef
from sitelens.session import ensure_checkpoint_dir

# Bounds are widened by this much (metres) before points count as surely inside
# or outside, so rounding never decides a pair near the radius.
SLACK_M = 1e-4
CUBE = ["_cx", "_cy", "_cz"]
CHUNK = 1 << 16


def _weighted_points(df: DataFrame, lat: str, lon: str, category: str | None, value: str | None = None) -> DataFrame:
    """Distinct (point, category) rows with their multiplicity, value sum and position."""
    cat = F.col(category) if category else F.lit(None).cast("string")
    v = F.col(value).cast("double") if value else F.lit(None).cast("double")
    g = df.groupBy(F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), cat.alias("_cat")) \
        .agg(F.count(F.lit(1)).alias("_w"), F.coalesce(F.sum(v), F.lit(0.0)).alias("_v"), F.count(v).alias("_vn"))
    x, y, z = ecef(F.col("_lat"), F.col("_lon"))
    return g.select("_lat", "_lon", "_cat", "_w", "_v", "_vn", x.alias("_x"), y.alias("_y"), z.alias("_z"),
                    F.monotonically_increasing_id().alias("_pid"))


def _band_height(flat: np.ndarray, radius_m: float, leaf_points: int, max_level: int) -> float:
    """The radius, halved until the unclear ends of a band hold about ``leaf_points`` points where most points lie."""
    cell = radius_m / 8
    _, n = np.unique(np.floor(flat / cell), axis=0, return_counts=True)
    density = (n.astype(float) ** 2).sum() / n.sum() / cell ** 2
    level = np.ceil(0.5 * np.log2(np.pi * density * radius_m ** 2 / leaf_points))
    return radius_m / 2.0 ** min(max(level, 0.0), max_level)


def _sums_within(probes: np.ndarray, wanted: np.ndarray, points: np.ndarray, group: np.ndarray, values: np.ndarray,
                 radius_m: float, leaf_points: int, max_level: int) -> np.ndarray:
    """For each probe: the sums of ``values`` over the points within the radius whose group is the wanted one."""
    centre = points.mean(axis=0)
    axes = np.linalg.svd(centre[None, :])[2].T  # the first axis points up, the others span the ground
    (pw, pu, pv), (bw, bu, bv) = ((probes - centre) @ axes).T, ((points - centre) @ axes).T
    height = _band_height(np.stack([bu, bv], axis=1), radius_m, leaf_points, max_level)
    reach = int(np.ceil((radius_m + SLACK_M) / height)) + 1
    left, low = min(pu.min(), bu.min()) - 2 * radius_m, min(pv.min(), bv.min()) - (reach + 1) * height
    width = max(pu.max(), bu.max()) + 2 * radius_m - left
    pu, bu, pv, bv = pu - left, bu - left, pv - low, bv - low
    bands = int(max(pv.max(), bv.max()) / height) + reach + 2
    place = (group * bands + np.floor(bv / height)) * width + bu  # by group, then band, then along the band
    order = np.argsort(place)
    place, points, values = place[order], points[order], values[order]
    running = np.concatenate([np.zeros((1, values.shape[1]), np.longdouble), np.cumsum(values, axis=0, dtype=np.longdouble)])
    rise = max(pw.max(), bw.max()) - min(pw.min(), bw.min())
    outer2, inner2 = (radius_m + SLACK_M) ** 2, (radius_m - SLACK_M) ** 2 - rise ** 2
    out = np.zeros((len(probes), values.shape[1]))
    for start in range(0, len(probes), CHUNK):
        part = slice(start, start + CHUNK)
        u, v, sums = pu[part], pv[part], out[part]
        for step in range(-reach, reach + 1):
            band = np.floor(v / height) + step
            below, above = v - band * height, (band + 1) * height - v
            near2, far2 = np.maximum(np.maximum(-below, -above), 0.0) ** 2, np.maximum(below, above) ** 2
            at = np.flatnonzero(near2 <= outer2)
            middle = (wanted[part][at] * bands + band[at]) * width + u[at]
            half = np.sqrt(outer2 - near2[at])
            first, last = np.searchsorted(place, middle - half), np.searchsorted(place, middle + half, "right")
            sure = far2[at] <= inner2
            half = np.sqrt(np.maximum(inner2 - far2[at], 0.0))
            a = np.where(sure, np.searchsorted(place, middle - half), last)
            b = np.where(sure, np.searchsorted(place, middle + half, "right"), last)
            sums[at] += (running[b] - running[a]).astype(float)
            _add_tested(sums, probes[part], np.concatenate([at, at]), np.concatenate([first, b]), np.concatenate([a, last]),
                        points, values, radius_m)
    return out


def _add_tested(sums: np.ndarray, probes: np.ndarray, who: np.ndarray, first: np.ndarray, last: np.ndarray, points: np.ndarray,
                values: np.ndarray, radius_m: float, pairs: int = 1 << 21) -> None:
    """Add the values of those points from ``first`` to ``last`` that lie within the radius, some ``pairs`` at a time."""
    some = last > first
    who, first, size = who[some], first[some], (last - first)[some]
    ends = np.cumsum(size)
    start = 0
    while start < len(who):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - size[start] + pairs, "right")))
        n = size[start:stop]
        p = np.repeat(who[start:stop], n)
        b = np.arange(n.sum()) + np.repeat(first[start:stop] - np.cumsum(n) + n, n)
        inside = ((probes[p] - points[b]) ** 2).sum(axis=1) <= radius_m * radius_m
        p, b = p[inside], b[inside]
        for i in range(values.shape[1]):
            sums[:, i] += np.bincount(p, weights=values[b, i], minlength=len(sums))
        start = stop


def _by_cube(p: DataFrame, b: DataFrame, radius_m: float, task_points: int):
    """Probes cogrouped with the points that they may reach, at most about ``task_points`` of each in a group."""
    edge = F.lit(4.0 * radius_m)
    probes = p.select("_pid", "_cat", "_x", "_y", "_z", *[F.floor(F.col(f"_{a}") / edge).alias(f"_c{a}") for a in "xyz"])
    points = b.select("_w", "_v", "_vn", *[F.col(c).alias(f"_b{c[1:]}") for c in ("_pid", "_cat", "_x", "_y", "_z")])
    for a in "xyz":
        ends = [F.floor((F.col(f"_b{a}") + F.lit(d * (radius_m + 1.0))) / edge) for d in (-1, 1)]
        points = points.withColumn(f"_c{a}", F.explode(F.sequence(*ends)))
    tasks = [df.groupBy(*CUBE).agg(F.ceil(F.count(F.lit(1)) / F.lit(task_points)).alias(n)) for df, n in ((probes, "_np"), (points, "_nb"))]
    tasks = tasks[0].join(tasks[1], CUBE)
    # A number given here keeps cubes with few bytes but much work from being packed into one task.
    partitions = int(p.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return df.join(tasks, CUBE).withColumn(own, F.pmod(F.xxhash64(key), F.col(f"_n{own[-1]}"))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"_n{other[-1]}") - 1))).drop("_np", "_nb") \
            .repartition(partitions, *CUBE, "_part_p", "_part_b").groupBy(*CUBE, "_part_p", "_part_b")

    return dealt(probes, "_pid", "_part_p", "_part_b").cogroup(dealt(points, "_bpid", "_part_b", "_part_p"))


def _point_tables(probe: DataFrame, build: DataFrame, lat: str, lon: str, probe_category: str | None,
                  build_category: str | None, value: str | None) -> tuple[DataFrame, DataFrame]:
    """Checkpointed weighted probe and build points (one table when ``probe is build``)."""
    ensure_checkpoint_dir(build.sparkSession)
    b = _weighted_points(build, lat, lon, build_category, value).checkpoint()
    if probe is build and probe_category == build_category:
        return b, b
    return _weighted_points(probe, lat, lon, probe_category).checkpoint(), b


def radius_counts(probe: DataFrame, build: DataFrame, radius_m: float = 500.0,
                  lat: str = "latitude", lon: str = "longitude",
                  category: str | None = "primary_category", leaf_points: int = 32,
                  max_level: int = 12, task_points: int = 250_000) -> DataFrame:
    """For each distinct probe point (and category): build rows within ``radius_m``.

    Returns ``_klat, _klon, _kcat, _n_all, _n_same`` where ``_n_all`` counts build
    rows at chord distance <= radius and ``_n_same`` those with an equal,
    non-null category.  Probe points with no neighbour get 0.  Bands are halved
    until about ``leaf_points`` distinct points in each are tested directly, at
    most ``max_level`` times.
    """
    p, b = _point_tables(probe, build, lat, lon, category, category, None)

    def count(probes: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if probes.empty or points.empty:
            return pd.DataFrame({"_pid": [], "_a": [], "_s": []}).astype("int64")
        codes, _ = pd.factorize(pd.concat([probes["_cat"], points["_bcat"]]))  # null is -1
        own, theirs = codes[:len(probes)], codes[len(probes):]
        at, xyz = probes[["_x", "_y", "_z"]].to_numpy(), points[["_bx", "_by", "_bz"]].to_numpy()
        weight = points[["_w"]].to_numpy(float)
        same = np.zeros(len(probes))
        mine, known = own >= 0, theirs >= 0
        if mine.any() and known.any():
            same[mine] = _sums_within(at[mine], own[mine], xyz[known], theirs[known], weight[known], radius_m, leaf_points, max_level)[:, 0]
        every = _sums_within(at, np.zeros_like(own), xyz, np.zeros_like(theirs), weight, radius_m, leaf_points, max_level)[:, 0]
        return pd.DataFrame({"_pid": probes["_pid"], "_a": every.astype("int64"), "_s": same.astype("int64")})

    counts = _by_cube(p, b, radius_m, task_points).applyInPandas(count, "_pid LONG, _a LONG, _s LONG") \
        .groupBy("_pid").agg(F.sum("_a").alias("_n_all"), F.sum("_s").alias("_n_same"))
    return p.select("_pid", "_lat", "_lon", "_cat").join(counts, "_pid", "left").select(
        F.col("_lat").alias("_klat"), F.col("_lon").alias("_klon"), F.col("_cat").alias("_kcat"),
        F.coalesce(F.col("_n_all"), F.lit(0)).cast("bigint").alias("_n_all"),
        F.coalesce(F.col("_n_same"), F.lit(0)).cast("bigint").alias("_n_same"))


def radius_category_totals(probe: DataFrame, build: DataFrame, value: str, radius_m: float = 500.0,
                           lat: str = "latitude", lon: str = "longitude", category: str = "primary_category",
                           leaf_points: int = 32, max_level: int = 12, task_points: int = 250_000) -> DataFrame:
    """Per distinct probe point and build category: rows within ``radius_m`` and their ``value`` totals.

    Returns ``_klat, _klon, category, _n, _vsum, _vn``: the number of build rows
    of that category (null is a category) within the radius, the sum of their
    non-null ``value`` and how many values were non-null.  Only categories with
    at least one row within the radius appear; a probe with none has no rows.
    """
    p, b = _point_tables(probe, build, lat, lon, None, category, value)

    def total(probes: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"_pid": [], "_bcat": [], "_w": [], "_v": [], "_vn": []})]
        at = probes[["_x", "_y", "_z"]].to_numpy()
        for cat, rows in points.groupby("_bcat", dropna=False) if len(probes) else ():
            sums = _sums_within(at, np.zeros(len(at), int), rows[["_bx", "_by", "_bz"]].to_numpy(), np.zeros(len(rows), int),
                                rows[["_w", "_v", "_vn"]].to_numpy(float), radius_m, leaf_points, max_level)
            some = sums[:, 0] > 0
            found.append(pd.DataFrame({"_pid": probes["_pid"][some], "_bcat": None if pd.isna(cat) else cat, "_w": sums[some, 0],
                                       "_v": sums[some, 1], "_vn": sums[some, 2]}))
        return pd.concat([f for f in found if len(f)] or found[:1]).astype({"_pid": "int64", "_bcat": object, "_w": "int64", "_vn": "int64"})

    totals = _by_cube(p, b, radius_m, task_points).applyInPandas(total, "_pid LONG, _bcat STRING, _w LONG, _v DOUBLE, _vn LONG") \
        .groupBy("_pid", "_bcat").agg(F.sum("_w").alias("_n"), F.sum("_v").alias("_vsum"), F.sum("_vn").alias("_vn"))
    return p.select("_pid", "_lat", "_lon").join(totals, "_pid").select(
        F.col("_lat").alias("_klat"), F.col("_lon").alias("_klon"), F.col("_bcat").alias(category),
        F.col("_n").cast("bigint").alias("_n"), "_vsum", F.col("_vn").cast("bigint").alias("_vn"))


def _attach(df: DataFrame, counts: DataFrame, lat: str, lon: str, category: str | None) -> DataFrame:
    cat = df[category] if category else F.lit(None).cast("string")
    cond = (df[lat] == F.col("_klat")) & (df[lon] == F.col("_klon")) & cat.eqNullSafe(F.col("_kcat"))
    return df.join(counts, cond, "left")


def with_competitor_counts(df: DataFrame, radius_m: float = 500.0, lat: str = "latitude",
                           lon: str = "longitude", category: str = "primary_category") -> DataFrame:
    """Add ``competitor_count`` (other rows within the radius) and ``similar_cuisine_count``.

    Self is excluded by identity only: rows at one point count each other.  A
    null category matches nothing.  Rows without a point get null counts.
    """
    located = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    counts = radius_counts(located, located, radius_m, lat, lon, category)
    out = _attach(df, counts, lat, lon, category)
    comp = (F.col("_n_all") - 1).cast("bigint")
    sim = F.when(F.col(category).isNull(), F.lit(0)).otherwise(F.col("_n_same") - 1).cast("bigint")
    return out.select(*[df[c] for c in df.columns],
                      F.when(F.col("_n_all").isNotNull(), comp).alias("competitor_count"),
                      F.when(F.col("_n_all").isNotNull(), sim).alias("similar_cuisine_count"))


def with_nearby_counts(sites: DataFrame, places: DataFrame, radius_m: float = 500.0, lat: str = "latitude",
                       lon: str = "longitude", site_category: str | None = None,
                       place_category: str = "primary_category") -> DataFrame:
    """Add counts of ``places`` within the radius of each site (sites are not places)."""
    p = places.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    if site_category and site_category != place_category:
        p = p.withColumnRenamed(place_category, site_category)
    located = sites.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    counts = radius_counts(located, p.select(lat, lon, *( [site_category] if site_category else [])),
                           radius_m, lat, lon, site_category)
    out = _attach(sites, counts, lat, lon, site_category)
    return out.select(*[sites[c] for c in sites.columns],
                      F.col("_n_all").cast("bigint").alias("competitor_count"),
                      F.col("_n_same").cast("bigint").alias("similar_cuisine_count"))


def nearby_category_profile(sites: DataFrame, places: DataFrame, value: str, radius_m: float = 500.0,
                            key: str = "site_id", site_category: str = "category",
                            place_category: str = "primary_category", lat: str = "latitude",
                            lon: str = "longitude") -> DataFrame:
    """For each located site, the places within the radius by category, largest category first.

    One row per site and nearby category (null is a category): ``places``,
    ``mean_<value>`` over the places with a value, ``same_category`` (the
    site's own intended category) and ``rank`` within the site.  Sites with
    no place within the radius have no rows.
    """
    located = sites.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(key, site_category, lat, lon)
    totals = radius_category_totals(located, places, value, radius_m, lat, lon, place_category)
    j = located.join(totals, (F.col(lat) == F.col("_klat")) & (F.col(lon) == F.col("_klon")))
    w = Window.partitionBy(key).orderBy(F.col("_n").desc(), F.col(place_category).asc_nulls_last())
    return j.select(
        key, F.col(place_category).alias("nearby_category"), F.col("_n").alias("places"),
        F.try_divide(F.col("_vsum"), F.col("_vn")).alias(f"mean_{value}"),
        F.coalesce(F.col(site_category) == F.col(place_category), F.lit(False)).alias("same_category"),
        F.row_number().over(w).cast("int").alias("rank"))


def axis_bin(col: str, lo, hi, bins: int) -> F.Column:
    """Right-closed equal-width bin of ``col`` over [lo, hi]; the minimum joins bin 0."""
    width = (hi - lo) / F.lit(float(bins))
    raw = F.ceil((F.col(col) - lo) / width) - 1
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(F.lit(bins - 1), F.greatest(F.lit(0), raw))).cast("int")


def grid_density(df: DataFrame, bins: int = 20, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Bin points on a bins x bins grid; a cell of n rows gives n - 1 competitors and n // 2 similar."""
    lat_lo, lat_hi = df.select(F.min(lat)).scalar(), df.select(F.max(lat)).scalar()
    lon_lo, lon_hi = df.select(F.min(lon)).scalar(), df.select(F.max(lon)).scalar()
    binned = df.select("*", axis_bin(lat, lat_lo, lat_hi, bins).alias("lat_bin"),
                       axis_bin(lon, lon_lo, lon_hi, bins).alias("lon_bin"))
    cells = binned.groupBy("lat_bin", "lon_bin").agg(F.count(F.lit(1)).alias("_n"))
    return binned.join(cells, ["lat_bin", "lon_bin"]).select(
        *df.columns, "lat_bin", "lon_bin",
        (F.col("_n") - 1).cast("bigint").alias("grid_competitor_count"),
        F.floor(F.col("_n") / 2).cast("bigint").alias("grid_similar_count"))
