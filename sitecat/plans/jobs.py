"""Named jobs: each loads the catalogue under ``root`` and runs one operator.

Every job has the signature ``job(spark, root) -> DataFrame`` and uses the
operator's default parameters, so it can be scheduled by name.  The jobs read
whole tables; nothing is sampled or capped except where a row limit is the
feature itself (a page, an autocomplete list, the newest log rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.functions import geometry as geo
from sitecat.operators import activity, batch, coded_values, footprint_repair, integrity, layers, networks, review, search, spatial, stats, suggest
from sitecat.operators import tiles, timeline, users, views, workflow
from sitecat.session import scratch_path
from sitecat.streaming import changes, ingest
from sitecat.sources import catalog as catalog_io
from sitecat.sources import export
from sitecat.sources import requests as reqs
from sitecat.sources.catalog import load_archive, load_catalog, load_requests, table_row_counts
from sitecat.sources.changes import compact


def _cat(spark: SparkSession, root: str):
    return load_catalog(spark, root)


# ---------------------------------------------------------------- scans and views


def load_catalog_counts(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts(_cat(spark, root))


def assets_with_contributors(spark: SparkSession, root: str) -> DataFrame:
    return views.assets_with_contributors(_cat(spark, root)).select("id", "contributors")


def asset_drafts_with_owner(spark: SparkSession, root: str) -> DataFrame:
    return views.asset_drafts_with_owner(_cat(spark, root)).select("id", "owner_id", "status", "owner_initials")


def links_with_roles(spark: SparkSession, root: str) -> DataFrame:
    return views.links_with_roles(_cat(spark, root)).select("id", "roles", "ref_roles", "contributors")


def link_drafts_with_roles(spark: SparkSession, root: str) -> DataFrame:
    return views.link_drafts_with_roles(_cat(spark, root)).select("id", "owner_id", "status", "roles", "ref_roles", "owner_initials")


# ---------------------------------------------------------------- search


def search_assets_torre(spark: SparkSession, root: str) -> DataFrame:
    """Assets named like 'torre', by municipality ascending, first page of 10."""
    return search.search_assets(_cat(spark, root), terms={"name": "torre"}, order_by="municipality", ascending=1, limit=10, page_no=1)


def search_links_dif(spark: SparkSession, root: str) -> DataFrame:
    """Links whose function contains 'dif', by date_ante descending, page 2 of 25."""
    return search.search_links(_cat(spark, root), terms={"function": "dif"}, order_by="date_ante", ascending=0, limit=25, page_no=2)


def sort_page_toponym(spark: SparkSession, root: str) -> DataFrame:
    return search.sort_page(_cat(spark, root), "toponym", 0, 50, 3)


def with_total_count_mulino(spark: SparkSession, root: str) -> DataFrame:
    return search.with_total_count(_cat(spark, root), "mulino", 20, 2)


def filter_id_range_from_3000(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_id_range(_cat(spark, root).assets, "3000-").select("id")


def filter_contains_crollo_valdi(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_contains(_cat(spark, root).assets, {"description": "crollo", "municipality": "VALDI"}).select("id")


def filter_equals_rudere(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_equals(_cat(spark, root), "rudere", "1000", "x")


def filter_roles_padding(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_roles(_cat(spark, root), "null", "CONCESS")


def present_assets(spark: SparkSession, root: str) -> DataFrame:
    return search.present_assets(_cat(spark, root))


def present_links(spark: SparkSession, root: str) -> DataFrame:
    return search.present_links(_cat(spark, root))


def suggest_municipalities_san(spark: SparkSession, root: str) -> DataFrame:
    return search.suggest_municipalities(_cat(spark, root), "san")


def suggest_toponyms_loc(spark: SparkSession, root: str) -> DataFrame:
    return search.suggest_toponyms(_cat(spark, root), "loc. ca")


def suggest_names_torre(spark: SparkSession, root: str) -> DataFrame:
    return search.suggest_names(_cat(spark, root), " Torre ")


def vocabulary_main_era(spark: SparkSession, root: str) -> DataFrame:
    return search.vocabulary_terms(_cat(spark, root), "main_era")


def latest_events_default(spark: SparkSession, root: str) -> DataFrame:
    return search.latest_requests(load_requests(spark, root), "")


def own_drafts(spark: SparkSession, root: str) -> DataFrame:
    return search.own_drafts(_cat(spark, root))


def asset_review_queue(spark: SparkSession, root: str) -> DataFrame:
    return search.asset_review_queue(_cat(spark, root))


def link_review_queue(spark: SparkSession, root: str) -> DataFrame:
    return search.link_review_queue(_cat(spark, root))


def contributed_assets(spark: SparkSession, root: str) -> DataFrame:
    return search.contributed_assets(_cat(spark, root))


def contributed_links(spark: SparkSession, root: str) -> DataFrame:
    return search.contributed_links(_cat(spark, root))


# ---------------------------------------------------------------- requests, guards, statistics



def _parsed(spark: SparkSession, root: str, *endpoints: str) -> DataFrame:
    logged = load_requests(spark, root)
    return reqs.parse_change_requests(logged.filter(F.col("endpoint").isin(*endpoints)) if endpoints else logged)


def ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    """The readable requests; unreadable ones go to a quarantine in a new scratch folder, with their raw bodies."""
    parsed, quarantine = reqs.ingest_requests(load_requests(spark, root))
    quarantine.write.parquet(scratch_path(spark, "quarantine"))
    return parsed


def attach_actor(spark: SparkSession, root: str) -> DataFrame:
    out = integrity.attach_actor(_parsed(spark, root), _cat(spark, root).users)
    return out.select("request_id", "actor_role", "id_allowed")


def resolve_link_endpoints(spark: SparkSession, root: str) -> DataFrame:
    parsed = _parsed(spark, root, "links/create", "links/edit")
    out = integrity.resolve_link_endpoints(parsed, _cat(spark, root), approved_only=False)
    return out.select(
        "request_id",
        "valid",
        F.col("resolved_asset_owner_id").alias("asset_owner_id"),
        F.col("resolved_ref_asset_owner_id").alias("ref_asset_owner_id"),
    )


def explode_roles(spark: SparkSession, root: str) -> DataFrame:
    parsed = _parsed(spark, root, "links/create", "links/edit", "links/approve")
    return integrity.explode_roles(parsed, ["request_id"])


def referenced_assets(spark: SparkSession, root: str) -> DataFrame:
    return integrity.referenced_assets(_cat(spark, root))


def blocked_link_drafts(spark: SparkSession, root: str) -> DataFrame:
    return integrity.blocked_link_drafts(_cat(spark, root))


def catalogue_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity.catalogue_integrity_report(_cat(spark, root))


def used_ids(spark: SparkSession, root: str) -> DataFrame:
    return stats.used_ids(_cat(spark, root))


def last_used_id(spark: SparkSession, root: str) -> DataFrame:
    return stats.last_used_id(_cat(spark, root))


def next_free_id(spark: SparkSession, root: str) -> DataFrame:
    return stats.next_free_id(_cat(spark, root))


def next_free_id_strict(spark: SparkSession, root: str) -> DataFrame:
    return stats.next_free_id_strict(_cat(spark, root))


def user_draft_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.user_draft_counts(_cat(spark, root))


def draft_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.draft_status_counts(_cat(spark, root))


def review_backlog(spark: SparkSession, root: str) -> DataFrame:
    return stats.review_backlog(_cat(spark, root))


def user_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return stats.user_dashboard(_cat(spark, root))


def batch_next_ids(spark: SparkSession, root: str) -> DataFrame:
    """The next free ID for the actor of every logged next-ID request."""
    cat = _cat(spark, root)
    asks = reqs.distinct_requests(load_requests(spark, root), ["ids/next"]).select("request_id", "actor_id")
    ids = stats.next_free_id(cat).withColumnRenamed("uid", "actor_id")
    return asks.join(ids, "actor_id", "left").select("request_id", "actor_id", "next_id")


def batch_user_stats(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard row of the actor of every logged statistics request."""
    cat = _cat(spark, root)
    asks = reqs.distinct_requests(load_requests(spark, root), ["stats/user"]).select("request_id", F.col("actor_id").alias("uid"))
    dash = stats.user_dashboard(cat)
    return asks.join(dash, "uid").select("request_id", *dash.columns)


# ---------------------------------------------------------------- geometry and spatial


def _footprint_requests(spark: SparkSession, root: str) -> DataFrame:
    parsed = _parsed(spark, root, "assets/create", "assets/edit", "assets/approve", "assets/check_distance")
    g, w, bad = geo.build_footprint(F.col("vertices"))
    return parsed.select("request_id", "endpoint", "id", g.alias("geom"), w.alias("wkt"), bad.alias("invalid"))


def build_footprints(spark: SparkSession, root: str) -> DataFrame:
    return _footprint_requests(spark, root).select("request_id", "geom", "wkt", "invalid")


def project_mercator(spark: SparkSession, root: str) -> DataFrame:
    a = _cat(spark, root).assets.select("id", geo.project_mercator(F.col("geom")).alias("geom_3857"))
    bx = geo.bounding_box(F.col("geom_3857"))
    return a.select("id", "geom_3857", *[c.alias(n) for c, n in zip(bx, ["min_x", "min_y", "max_x", "max_y"])])


def footprint_centroids(spark: SparkSession, root: str) -> DataFrame:
    return layers.footprint_centroids(_cat(spark, root))


def footprints_to_geojson(spark: SparkSession, root: str) -> DataFrame:
    return layers.footprints_to_geojson(_cat(spark, root))


def flip_coordinates(spark: SparkSession, root: str) -> DataFrame:
    p = _cat(spark, root).provinces
    return p.select("gid", geo.flip_coordinates(F.col("centroid")).alias("centroid_flipped"))


def province_features(spark: SparkSession, root: str) -> DataFrame:
    return layers.province_features(_cat(spark, root)).select("gid", "feature")


def feature_collections(spark: SparkSession, root: str) -> DataFrame:
    return layers.feature_collections(layers.province_features(_cat(spark, root)), "cod_reg")


def all_footprints(spark: SparkSession, root: str) -> DataFrame:
    return spatial.all_footprints(_cat(spark, root))


def nearby_assets(spark: SparkSession, root: str) -> DataFrame:
    """Proximity check for every logged check-distance request with a valid polygon."""
    probes = _footprint_requests(spark, root).filter(
        (F.col("endpoint") == "assets/check_distance") & F.col("geom").isNotNull() & ~F.col("invalid")
    )
    return spatial.nearby_assets(_cat(spark, root), probes.select("request_id", "id", "geom"))


def duplicate_asset_scan(spark: SparkSession, root: str) -> DataFrame:
    return spatial.duplicate_asset_scan(_cat(spark, root))


def duplicate_asset_groups(spark: SparkSession, root: str) -> DataFrame:
    return spatial.duplicate_asset_groups(_cat(spark, root))


def footprint_distances(spark: SparkSession, root: str) -> DataFrame:
    return spatial.footprint_distances(_cat(spark, root))


def assets_by_province(spark: SparkSession, root: str) -> DataFrame:
    return spatial.assets_by_province(_cat(spark, root))


def _all_asset_keys(cat) -> DataFrame:
    return cat.assets.select("id", F.lit(None).cast("bigint").alias("owner_id")).unionByName(cat.asset_drafts.select("id", "owner_id"))


def asset_details(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return layers.asset_details(cat, _all_asset_keys(cat))


def link_details(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    keys = cat.links.select("id", F.lit(None).cast("bigint").alias("owner_id")).unionByName(cat.link_drafts.select("id", "owner_id"))
    return layers.link_details(cat, keys, viewer=1)


# ---------------------------------------------------------------- change requests


def _change(op, spark: SparkSession, root: str) -> DataFrame:
    """Apply the logged requests, store what they change in a new scratch folder, and return the outcomes."""
    return workflow.save_changes(op(_cat(spark, root), load_requests(spark, root)), scratch_path(spark, "changes"))


def create_assets(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.create_assets, spark, root)


def edit_approved_assets(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.edit_approved_assets, spark, root)


def edit_asset_drafts(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.edit_asset_drafts, spark, root)


def submit_asset_drafts(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.submit_asset_drafts, spark, root)


def return_asset_drafts(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.return_asset_drafts, spark, root)


def approve_assets(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.approve_assets, spark, root)


def delete_approved_assets(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.delete_approved_assets, spark, root)


def delete_asset_drafts(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.delete_asset_drafts, spark, root)


def create_links(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.create_links, spark, root)


def edit_approved_links(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.edit_approved_links, spark, root)


def edit_link_drafts(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.edit_link_drafts, spark, root)


def submit_link_drafts(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.submit_link_drafts, spark, root)


def return_link_drafts(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.return_link_drafts, spark, root)


def approve_links(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.approve_links, spark, root)


def delete_approved_links(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.delete_approved_links, spark, root)


def delete_link_drafts(spark: SparkSession, root: str) -> DataFrame:
    return _change(workflow.delete_link_drafts, spark, root)


def upsert_users(spark: SparkSession, root: str) -> DataFrame:
    return _change(users.upsert_users, spark, root)


def id_range_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return users.id_range_conflicts(_cat(spark, root), load_requests(spark, root))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    return users.assign_ids(_cat(spark, root), load_requests(spark, root))


def normalize_blanks(spark: SparkSession, root: str) -> DataFrame:
    """Approved assets with every text column trimmed and blanks turned to null."""
    return search.normalize_blanks(_cat(spark, root).assets)


# ---------------------------------------------------------------- review


def draft_changes(spark: SparkSession, root: str) -> DataFrame:
    return review.draft_changes(_cat(spark, root))


def asset_review_trail(spark: SparkSession, root: str) -> DataFrame:
    return review.asset_review_trail(_cat(spark, root), load_archive(spark, root))


def reviewer_throughput(spark: SparkSession, root: str) -> DataFrame:
    return review.reviewer_throughput(load_archive(spark, root))


# ---------------------------------------------------------------- whole-catalogue analyses


def asset_networks(spark: SparkSession, root: str) -> DataFrame:
    return networks.asset_networks(_cat(spark, root))


def function_timeline(spark: SparkSession, root: str) -> DataFrame:
    return timeline.function_timeline(_cat(spark, root))


def misplaced_assets(spark: SparkSession, root: str) -> DataFrame:
    return spatial.misplaced_assets(_cat(spark, root))


def repair_footprints(spark: SparkSession, root: str) -> DataFrame:
    """Broken and repaired footprints; the repaired tables go to a new scratch folder."""
    return footprint_repair.repair_footprints(_cat(spark, root), scratch_path(spark, "repaired-footprints"))


def asset_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The map layer, stored by zoom in a new scratch folder."""
    return tiles.asset_tiles(_cat(spark, root), scratch_path(spark, "asset-tiles"))


def repair_coded_values(spark: SparkSession, root: str) -> DataFrame:
    """The wrong values of coded columns; the repaired tables go to a new scratch folder."""
    return coded_values.repair_coded_values(_cat(spark, root), scratch_path(spark, "repaired-tables"))


# ---------------------------------------------------------------- sinks


def save_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Persist the catalogue to a new folder under the checkpoint root and count it back."""
    return catalog_io.save_catalog(_cat(spark, root), scratch_path(spark, "saved-catalog"))


def export_asset_layer(spark: SparkSession, root: str) -> DataFrame:
    return export.export_asset_layer(_cat(spark, root), scratch_path(spark, "asset-layer"))


def export_link_layer(spark: SparkSession, root: str) -> DataFrame:
    return export.export_link_layer(_cat(spark, root), scratch_path(spark, "link-layer"))


def export_province_map(spark: SparkSession, root: str) -> DataFrame:
    return export.export_province_map(_cat(spark, root), scratch_path(spark, "province-map"))


def batch_asset_search(spark: SparkSession, root: str) -> DataFrame:
    return search.batch_asset_search(_cat(spark, root), load_requests(spark, root))


def batch_link_search(spark: SparkSession, root: str) -> DataFrame:
    return search.batch_link_search(_cat(spark, root), load_requests(spark, root))


def batch_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return suggest.batch_suggestions(_cat(spark, root), load_requests(spark, root))


# ---------------------------------------------------------------- whole batches


def apply_change_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole request log as one batch; store its changes, the catalogue they make and the log rows."""
    cat = _cat(spark, root)
    result = batch.apply_change_batch(cat, load_requests(spark, root))
    compact(cat, [result.changes], scratch_path(spark, "catalog-version"))
    activity.append_events(result.log, scratch_path(spark, "activity-log"))
    return result.outcomes


def append_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole request log as one batch, add its events to a stored activity log and return that log."""
    path = scratch_path(spark, "activity-log")
    activity.append_events(batch.apply_change_batch(_cat(spark, root), load_requests(spark, root)).log, path)
    return activity.read_events(spark, path)


def activity_log(spark: SparkSession, root: str) -> DataFrame:
    """Log every request that creates, edits, approves or deletes, each judged on its own, and read the log back."""
    cat, requests, path = _cat(spark, root), load_requests(spark, root), scratch_path(spark, "activity-log")
    activity.append_events(activity.event_rows(activity.judge_logged_requests(cat, requests), requests, cat.users), path)
    return activity.read_events(spark, path)


# ---------------------------------------------------------------- streams


def stream_request_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the request log as a stream until caught up; return the parsed table."""
    out = scratch_path(spark, "ingest-out")
    ckpt = scratch_path(spark, "ingest-checkpoint")
    for q in ingest.start_request_ingest(spark, root, out, ckpt):
        q.awaitTermination()
    return ingest.read_ingested(spark, out)


def stream_change_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply the request log as a stream of change batches until caught up; return the outcomes."""
    versions = scratch_path(spark, "catalog-versions")
    q = changes.start_change_stream(spark, root, root, versions, scratch_path(spark, "change-checkpoint"))
    q.awaitTermination()
    return changes.stream_outcomes(spark, versions)


def asset_change_history(spark: SparkSession, root: str) -> DataFrame:
    return views.asset_change_history(_cat(spark, root))
