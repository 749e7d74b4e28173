"""The review of drafts: what an approval would change, how changes came about, and how long drafts waited."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.operators import views
from sitecat.operators.ranking import ordered_positions
from sitecat.sources.catalog import Catalog
from sitecat.sources.schemas import ASSET_TEXT_COLUMNS, LINK_TEXT_COLUMNS

# ---------------------------------------------------------------- what an approval would change


def _differences(kind: str, approved: DataFrame, drafts: DataFrame, shown: dict[str, callable]) -> DataFrame:
    """One row per field of ``shown`` in which a draft differs from the approved row of its id."""
    both = drafts.select("id", "owner_id", F.struct(*shown).alias("draft")).join(approved.select("id", F.struct(*shown).alias("approved")), "id")

    def change(field: str) -> Column:
        old, new = F.col("approved")[field], F.col("draft")[field]
        values = F.struct(F.lit(field).alias("field"), shown[field](old).alias("approved_value"), shown[field](new).alias("draft_value"))
        return F.when(~old.eqNullSafe(new), values)

    changes = both.select(F.lit(kind).alias("kind"), "id", "owner_id", F.explode(F.array_compact(F.array(*map(change, shown)))).alias("change"))
    return changes.select("kind", "id", "owner_id", "change.*")


def draft_changes(cat: Catalog) -> DataFrame:
    """For every draft of an approved site or link, the fields that approving it would change, with both values.

    kind ('asset' or 'link'), id, owner_id, field, approved_value and draft_value.  Values
    are text as stored, role lists JSON text; footprints are compared, but not shown.
    Null equals only null.  Drafts of new sites and links, and drafts that change
    nothing, have no rows.
    """
    text = lambda value: value.cast("string")
    assets = {name: text for name in ASSET_TEXT_COLUMNS} | {"geom": lambda _: F.lit(None).cast("string")}
    links = {name: text for name in ("asset_id", "ref_asset_id", *LINK_TEXT_COLUMNS)} | {"roles": views.roles_json, "ref_roles": views.roles_json}
    return _differences("asset", cat.assets, cat.asset_drafts, assets).unionByName(
        _differences("link", views.with_role_lists(cat.links, cat.link_roles), views.with_role_lists(cat.link_drafts, cat.link_draft_roles, "owner_id"), links)
    )


# ---------------------------------------------------------------- served requests

DRAFTING = ("create", "edit")


def served_changes(archive: DataFrame) -> DataFrame:
    """Distinct accepted changes: kind, action, item_id, owner_id, actor_id, request_id, received_at and ``moment``.

    ``item_id`` is the site's or link's id; ``moment`` orders requests as they were served.
    """
    rows = archive.filter("accepted").dropDuplicates(["request_id"])
    kind, action = (F.split_part("endpoint", F.lit("/"), F.lit(part)) for part in (1, 2))
    return rows.select(
        kind.alias("kind"), action.alias("action"), F.when(kind == "assets", F.col("asset_id")).otherwise(F.col("link_id")).alias("item_id"),
        "owner_id", "actor_id", "request_id", "received_at", F.struct("received_at", "request_id").alias("moment"),
    )


def _sent_after_drafting(changes: DataFrame) -> DataFrame:
    """The create and edit rows of drafts, with ``sent``: the owner's next submit of the same kind, if any.

    Rows are searched month by month, and months by their first submit, so no
    user's whole history has to be sorted in one task.
    """
    drafting = changes.filter(F.col("action").isin(*DRAFTING) & F.col("item_id").isNotNull() & F.col("owner_id").isNotNull())
    submits = changes.filter((F.col("action") == "submit") & F.col("actor_id").isNotNull()).withColumn("owner_id", F.col("actor_id"))
    rows = drafting.unionByName(submits).withColumn("_month", F.trunc("received_at", "month"))
    submit = F.when(F.col("action") == "submit", F.struct("moment", "actor_id"))
    month = ["kind", "owner_id", "_month"]
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_same", F.last(submit, ignorenulls=True).over(before(month, "moment")))
    months = rows.groupBy(*month).agg(F.min(submit).alias("_first"))
    months = months.withColumn("_later", F.last("_first", ignorenulls=True).over(before(month[:2], "_month"))).drop("_first")
    found = rows.filter(F.col("action") != "submit").join(months, month)
    return found.withColumn("sent", F.coalesce("_same", "_later")).drop("_same", "_later", "_month")


def _with_submit_behind(rows: DataFrame, group: list[str]) -> DataFrame:
    """Add ``behind``: the first submit between a row and the latest create or edit before it in its group.

    ``rows`` has ``sent`` on create and edit rows.
    """
    earlier = Window.partitionBy(*group).orderBy("moment").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last(F.when(F.col("action").isin(*DRAFTING), F.struct("sent")), ignorenulls=True).over(earlier)
    return rows.withColumn("_latest", latest["sent"]).withColumn("behind", F.when(F.col("_latest.moment") < F.col("moment"), F.col("_latest"))).drop("_latest")


def _draft_rows(changes: DataFrame, actions: tuple[str, ...]) -> DataFrame:
    """Drafting rows with ``sent``, and rows of the other ``actions`` on drafts."""
    others = changes.filter(F.col("action").isin(*actions) & F.col("item_id").isNotNull() & F.col("owner_id").isNotNull())
    return _sent_after_drafting(changes).unionByName(others, allowMissingColumns=True)


def asset_review_trail(cat: Catalog, archive: DataFrame) -> DataFrame:
    """For every audited change of a site that came from a draft, the requests that led to it, in order.

    A trail ends with the approval of a draft.  It holds the draft's creates, edits and
    returns since the previous approval or deletion of that draft and, for the approval
    and each return, the submit that the reviewer answered.  Columns: asset_id, user_id
    (the draft's owner), changed_at, step, request_id, event ('draft', 'submit', 'return'
    or 'approve'), actor_id and event_at.
    """
    draft = ["item_id", "owner_id"]
    rows = _draft_rows(served_changes(archive.filter(F.col("endpoint").startswith("assets/"))), ("return", "approve", "delete_draft"))
    ends = F.col("action").isin("approve", "delete_draft").cast("int")
    earlier = Window.partitionBy(*draft).orderBy("moment").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_round", F.coalesce(F.sum(ends).over(earlier), F.lit(0)))
    rows = _with_submit_behind(rows, [*draft, "_round"])

    audited = cat.asset_audit.select(F.col("asset_id").alias("item_id"), F.col("user_id").alias("owner_id"), F.col("ts").alias("received_at"))
    trails = rows.filter(F.col("action") == "approve").join(audited, [*draft, "received_at"], "left_semi")
    trails = trails.select(*draft, "_round", F.col("received_at").alias("changed_at"))
    inside = rows.join(trails, [*draft, "_round"])
    event = F.when(F.col("action").isin(*DRAFTING), "draft").otherwise(F.col("action"))
    own = F.struct("moment", event.alias("event"), "actor_id")
    submit = F.when(F.col("behind").isNotNull() & ~F.col("action").isin(*DRAFTING), F.struct("behind.moment", F.lit("submit").alias("event"), "behind.actor_id"))
    events = inside.select(*draft, "changed_at", F.explode(F.array_compact(F.array(own, submit))).alias("e")).distinct()
    step = F.row_number().over(Window.partitionBy(*draft, "changed_at").orderBy("e.moment"))
    return events.select(
        F.col("item_id").alias("asset_id"), F.col("owner_id").alias("user_id"), "changed_at", step.alias("step"),
        "e.moment.request_id", "e.event", "e.actor_id", F.col("e.moment.received_at").alias("event_at"),
    )


def _medians(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` per group; rows are ranked in many tasks, however large a group is."""
    ranked = ordered_positions(values, [F.col(value), F.col("request_id")], group, "_rank", as_type="bigint")
    sizes = values.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
    middle = (F.col("_rank") * 2).between(F.col("_size"), F.col("_size") + 2)
    return ranked.join(sizes, group).filter(middle).groupBy(*group).agg(F.avg(value).alias("median"))


def reviewer_throughput(archive: DataFrame) -> DataFrame:
    """Per reviewer and month, their approvals, returns and deletions, and the median time drafts had waited.

    Deletions of drafts count unless the owner made them.  A draft has waited, in
    seconds, since the owner's first submit after its latest create or edit; decisions on
    anything else, or on drafts never submitted, count without a wait.
    """
    changes = served_changes(archive)
    by_reviewer = F.col("actor_id").isNotNull() & ((F.col("action") != "delete_draft") | (F.col("owner_id") != F.col("actor_id")))
    deciding = ("approve", "return", "delete_draft")
    group = ["reviewer_id", "month"]
    named = lambda rows: rows.withColumns({"reviewer_id": F.col("actor_id"), "month": F.trunc("received_at", "month")})

    decisions = named(changes.filter(F.col("action").isin(*deciding, "delete") & by_reviewer))
    number = lambda *actions: F.count(F.when(F.col("action").isin(*actions), 1))
    counts = decisions.groupBy(*group).agg(number("approve").alias("approvals"), number("return").alias("returns"), number("delete", "delete_draft").alias("deletions"))

    answered = _with_submit_behind(_draft_rows(changes, deciding), ["kind", "item_id", "owner_id"])
    waited = named(answered.filter(F.col("behind").isNotNull() & F.col("action").isin(*deciding) & by_reviewer))
    waits = waited.select(*group, "request_id", (F.unix_micros("received_at") - F.unix_micros("behind.moment.received_at")).alias("wait"))
    medians = _medians(waits, group, "wait").select(*group, (F.col("median") / 1e6).alias("median_wait"))
    return counts.join(medians, group, "left").select(*group, "approvals", "returns", "deletions", "median_wait")
