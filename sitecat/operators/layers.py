"""GeoJSON layers and detail lookups for map clients and GIS tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.functions import geometry as geo
from sitecat.operators import views
from sitecat.sources.catalog import Catalog
from sitecat.sources.schemas import ASSET_TEXT_COLUMNS

_KEEP_NULLS = {"ignoreNullFields": "false"}


def footprints_to_geojson(cat: Catalog) -> DataFrame:
    """Every approved asset's footprint and centroid as GeoJSON text."""
    a = cat.assets.select("id", "geom", geo.centroid("geom").alias("_c"))
    return a.select("id", geo.multipolygon_geojson(F.col("geom")).alias("geojson"), geo.point_geojson(F.col("_c")).alias("centroid_geojson"))


def footprint_centroids(cat: Catalog) -> DataFrame:
    c = cat.assets.select("id", geo.centroid("geom").alias("_c"))
    return c.select("id", F.col("_c")[0].alias("centroid_x"), F.col("_c")[1].alias("centroid_y"))


def asset_features(cat: Catalog) -> DataFrame:
    """One GeoJSON Feature per approved asset, with its text attributes."""
    geometry = F.when(F.col("geom").isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"), F.col("geom").alias("coordinates")))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("id").alias("id"),
        geometry.alias("geometry"),
        F.struct(*[F.col(c) for c in ASSET_TEXT_COLUMNS]).alias("properties"),
    )
    return cat.assets.select("id", F.to_json(feature, _KEEP_NULLS).alias("feature"))


def province_features(cat: Catalog) -> DataFrame:
    """One GeoJSON Feature per province; the flipped centroid is a Point string in ``centr``."""
    p = cat.provinces
    props = [c for c in p.columns if c not in ("gid", "geom")]
    centr = geo.point_geojson(geo.flip_coordinates(F.col("centroid")))
    geometry = F.when(F.col("geom").isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"), F.col("geom").alias("coordinates")))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("gid").alias("id"),
        geometry.alias("geometry"),
        F.struct(*[F.col(c) for c in props], centr.alias("centr")).alias("properties"),
    )
    return p.select("gid", "cod_reg", F.to_json(feature, _KEEP_NULLS).alias("feature"))


def _collection(features: F.Column) -> F.Column:
    return F.concat(F.lit('{"type":"FeatureCollection","features":['), F.array_join(features, ","), F.lit("]}"))


def feature_collections(features: DataFrame, by: str) -> DataFrame:
    """One FeatureCollection per value of ``by``, features in ascending gid order."""
    g = features.groupBy(by).agg(F.sort_array(F.collect_list(F.struct("gid", "feature"))).alias("_f"))
    return g.select(by, F.size("_f").cast("bigint").alias("feature_count"), _collection(F.transform("_f", lambda s: s["feature"])).alias("collection"))


def province_map(cat: Catalog) -> DataFrame:
    """The whole province layer as one FeatureCollection.

    The province layer is a fixed administrative map that does not grow with
    the catalogue, so gathering it into one value is bounded.
    """
    f = province_features(cat).withColumn("_all", F.lit(1))
    return feature_collections(f, "_all").drop("_all")


def link_layer(cat: Catalog) -> DataFrame:
    """Approved links' twelve attribute columns with role lists as JSON text."""
    lk = views.links_with_roles(cat)
    cols = ["asset_id", "ref_asset_id", "name", "ref_name", "date_ante", "date_post", "date_kind", "function", "bibliography", "notes"]
    return lk.select(*cols, views.roles_json(F.col("roles")).alias("roles"), views.roles_json(F.col("ref_roles")).alias("ref_roles"))


def asset_details(cat: Catalog, keys: DataFrame) -> DataFrame:
    """Detail rows for (id, owner_id) keys: owner null names the approved asset."""
    k = keys.select("id", "owner_id").distinct()
    approved = views.assets_with_contributors(cat).select("id", F.lit(None).cast("bigint").alias("owner_id"), "contributors", "geom")
    approved = approved.join(k.filter(F.col("owner_id").isNull()).select("id"), "id", "left_semi")
    drafts = views.asset_drafts_with_owner(cat).select("id", "owner_id", F.col("owner_initials").alias("contributors"), "geom")
    drafts = drafts.join(k.filter(F.col("owner_id").isNotNull()), ["id", "owner_id"], "left_semi")
    rows = approved.unionByName(drafts).withColumn("_c", geo.centroid("geom"))
    return rows.select(
        "id",
        "owner_id",
        "contributors",
        geo.multipolygon_geojson(F.col("geom")).alias("geojson"),
        F.col("_c")[0].alias("centroid_x"),
        F.col("_c")[1].alias("centroid_y"),
    )


def link_details(cat: Catalog, keys: DataFrame, viewer: int) -> DataFrame:
    """Detail rows of links or link drafts for one viewer.

    A draft is visible to its owner and to reviewers; an unknown viewer sees
    approved links only.
    """
    k = keys.select("id", "owner_id").distinct()
    approved = views.links_with_roles(cat).select(
        "id", F.lit(None).cast("bigint").alias("owner_id"), F.lit(None).cast("int").alias("status"), "roles", "ref_roles", "contributors"
    )
    approved = approved.join(k.filter(F.col("owner_id").isNull()).select("id"), "id", "left_semi")
    who = cat.users.filter(F.col("uid") == F.lit(viewer)).select(F.col("role").alias("_viewer_role"))
    drafts = views.link_drafts_with_roles(cat).select(
        "id", "owner_id", "status", "roles", "ref_roles", F.col("owner_initials").alias("contributors")
    )
    drafts = drafts.join(k.filter(F.col("owner_id").isNotNull()), ["id", "owner_id"], "left_semi")
    # `who` holds at most the one viewer row.
    drafts = drafts.crossJoin(F.broadcast(who)).filter((F.col("owner_id") == F.lit(viewer)) | (F.col("_viewer_role") == "revisore")).drop("_viewer_role")
    rows = approved.unionByName(drafts)
    return rows.select(
        "id", "owner_id", "status", views.roles_json(F.col("roles")).alias("roles"), views.roles_json(F.col("ref_roles")).alias("ref_roles"), "contributors"
    )
