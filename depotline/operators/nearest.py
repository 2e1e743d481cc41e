"""Nearest warehouse by great-circle distance.

``with_nearest`` counts the sites first.  A few hundred are gathered into one array by
a scalar subquery, 24 bytes each, and every customer row scans that array with a
higher-order function: no join and no shuffle of the large side.

More sites are put into the cells of a grid, and a customer scans only those around its
own cell.  The cells are cubes in space, not squares of latitude and longitude, so the
date line and the poles are places like any other.  A customer without a site so close
that none outside these cells can be closer is tried again with larger cells.  Whoever
is left at the end, hundreds of miles from any site, scans all of them.

Ties go to the lowest warehouse id.
"""

from __future__ import annotations

from functools import reduce
from math import asin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from depotline.session import checkpoint_dir

#: Up to so many sites, every customer scans all of them.
SCANNED_SITES = 500
#: Edges of the cells in Earth radii: about 8, 31, 124 and 495 miles.
CELL_EDGES = (1 / 512, 1 / 128, 1 / 32, 1 / 8)


def sites_with_position(warehouses: DataFrame) -> DataFrame:
    """Warehouses with both coordinates, as (warehouse_id, lat, lon) doubles."""
    return (warehouses.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("warehouse_id", F.col("latitude").cast("double").alias("lat"),
                    F.col("longitude").cast("double").alias("lon")))


def sites_array(sites: DataFrame) -> Column:
    """All sites as one sorted ``array<struct<warehouse_id, lat, lon>>`` value."""
    packed = F.array_sort(F.collect_list(F.struct("warehouse_id", "lat", "lon")))
    return sites.agg(packed.alias("sites")).scalar()


def nearest_site(lat: Column, lon: Column, sites: Column) -> Column:
    """``struct<miles, warehouse_id>`` of the closest site; null without a position."""
    lat_d, lon_d = lat.cast("double"), lon.cast("double")
    candidates = F.transform(sites, lambda w: F.struct(
        haversine_miles(lat_d, lon_d, w["lat"], w["lon"]).alias("miles"),
        w["warehouse_id"].alias("warehouse_id")))
    best = F.array_min(candidates)
    return F.when(lat.isNotNull() & lon.isNotNull() & (F.size(sites) > 0), best)


def with_nearest(points: DataFrame, sites: DataFrame, scanned_sites: int = SCANNED_SITES) -> DataFrame:
    """``points`` with the closest of ``sites`` in ``nearest``, as from ``nearest_site``.

    ``points`` has columns ``latitude`` and ``longitude``.
    """
    return _nearest_of_all(points, sites) if sites.count() <= scanned_sites else _nearest_by_cells(points, sites)


def _nearest_of_all(points: DataFrame, sites: DataFrame) -> DataFrame:
    return (points.select("*", sites_array(sites).alias("_sites"))
            .select(*points.columns, nearest_site(F.col("latitude"), F.col("longitude"), F.col("_sites")).alias("nearest")))


def _cell(lat: Column, lon: Column, edge: float) -> list[Column]:
    """Numbers of the cube that holds a position on a globe of radius 1."""
    lat, lon = F.radians(lat.cast("double")), F.radians(lon.cast("double"))
    return [F.floor(place / edge) for place in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _sites_around(sites: DataFrame, edge: float) -> DataFrame:
    """For each cell the sites in it and in the 26 cells around it."""
    around = F.array(*[F.struct(*[(number + step).alias(axis) for axis, number, step in zip("xyz", _cell(F.col("lat"), F.col("lon"), edge), steps)])
                       for steps in ((x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1))])
    return (sites.select("warehouse_id", "lat", "lon", F.explode(around).alias("_cell"))
            .groupBy("_cell").agg(F.collect_list(F.struct("warehouse_id", "lat", "lon")).alias("_sites")))


def _nearest_by_cells(points: DataFrame, sites: DataFrame) -> DataFrame:
    checkpoint_dir(points.sparkSession)
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    done, left = [], points.where(placed)
    for edge in CELL_EDGES:
        own = F.struct(*[number.alias(axis) for axis, number in zip("xyz", _cell(F.col("latitude"), F.col("longitude"), edge))])
        # A sorted join: the table of cells is much larger than that of the sites, too large to
        # broadcast, and Spark splits a crowded cell's customers over several tasks.
        tried = (left.withColumn("_cell", own).join(_sites_around(sites, edge).hint("merge"), "_cell", "left")
                 .select(*points.columns, nearest_site(F.col("latitude"), F.col("longitude"), F.col("_sites")).alias("nearest")))
        # Whatever lies outside the cells is at least one edge away, in a straight line.
        reach = 2 * asin(edge / 2) * EARTH_RADIUS_MILES * (1 - 1e-9)
        tried = tried.checkpoint()
        sure = F.coalesce(F.col("nearest.miles") < reach, F.lit(False))
        done.append(tried.where(sure))
        left = tried.where(~sure).drop("nearest")
    # Those without a position are among the rest; they get null.
    return reduce(DataFrame.unionByName, done, _nearest_of_all(left.unionByName(points.where(~placed)), sites))
