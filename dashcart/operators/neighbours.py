"""The nearest other sites of every site, without comparing all pairs.

Sites are placed on a unit sphere and in a grid of cubes. All sites within one
cube's width lie in the 27 cubes around a site, so if enough are found that
near, they are the nearest. Sites without enough neighbours search again in
cubes four times as wide. On the sphere neither the 180th meridian nor a pole is special.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.session import reliable_checkpoint
from .utilities import great_circle_miles

_EARTH_KM = 6371.0


def nearest_sites(sites: DataFrame, k: int = 3, first_km: float = 1.0, key: str = "store_id", lat: str = "latitude",
                  lon: str = "longitude") -> DataFrame:
    """``key``, ``rank`` from 1, ``neighbour_id`` and ``distance_km`` of the ``k`` nearest other sites; equal distances go by id.

    Sites lacking a coordinate take no part. Of many sites at one place only the
    ``k + 1`` first by id can be anyone's neighbours, so only these are searched.
    """
    f, g = F.radians(F.col(lat).cast("double")), F.radians(F.col(lon).cast("double"))
    points = reliable_checkpoint(sites.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(key).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"),
        (F.cos(f) * F.cos(g)).alias("x"), (F.cos(f) * F.sin(g)).alias("y"), F.sin(f).alias("z")))
    at_place = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("id"))
    others = points.withColumn("_n", at_place).where(F.col("_n") <= k + 1).select(*[F.col(c).alias(f"{c}_b") for c in points.columns])
    by_distance = Window.partitionBy("id").orderBy("distance_km", "neighbour_id")
    searching, found, width = points, [], first_km / _EARTH_KM
    while True:
        last = width >= 2
        cube = [F.floor(F.col(c) / width) for c in ("x", "y", "z")]
        around = [F.explode(F.array(*[n + d for d in (-1, 0, 1)])) for n in cube]
        asked = searching.select("*", around[0].alias("i")).select("*", around[1].alias("j")).select("*", around[2].alias("l"))
        placed = others.select("*", *[F.floor(F.col(f"{c}_b") / width).alias(n) for c, n in zip("xyz", "ijl")])
        apart = F.sqrt(sum((F.pow(F.col(c) - F.col(f"{c}_b"), 2) for c in "xyz"), F.lit(0.0)))
        near = asked.join(placed, ["i", "j", "l"]).where(F.col("id") != F.col("id_b"))
        if not last:
            near = near.where(apart < width * (1 - 1e-9))
        ranked = (near.select("id", F.col("id_b").alias("neighbour_id"),
                              (great_circle_miles(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b")) * 1.60934).alias("distance_km"))
                  .withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k))
        ranked = reliable_checkpoint(ranked.select("id", "rank", "neighbour_id", "distance_km"))
        enough = ranked.where(F.col("rank") == k).select("id")
        found.append(ranked if last else ranked.join(enough, "id", "left_semi"))
        if last:
            break
        searching = reliable_checkpoint(searching.join(enough, "id", "left_anti"))
        if searching.isEmpty():
            break
        width *= 4
    out = found[0]
    for part in found[1:]:
        out = out.union(part)
    return out.withColumnRenamed("id", key)


# Reference SQL (DuckDB over the raw tables, staging CTEs added by the staging module).
NEAREST_STORES_SQL = """
SELECT store_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY distance_km, neighbour_id) AS rank FROM (
    SELECT a.store_id, b.store_id AS neighbour_id,
           2 * 3961 * asin(sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
             + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))) * 1.60934
             AS distance_km
    FROM stg_dark_stores a JOIN stg_dark_stores b ON a.store_id <> b.store_id))
WHERE rank <= 3
"""
