"""Reference SQL for catalogue queries, for DuckDB over the same Parquet tables.

Each constant states in plain SQL what one job returns (with the job's
default parameters), over views named after the tables.  The test suite runs
them next to the Spark jobs and compares the rows.
"""

ASSETS_WITH_CONTRIBUTORS_SQL = """
SELECT a.id,
       (SELECT string_agg(i, ', ' ORDER BY i)
          FROM (SELECT DISTINCT u.initials AS i
                  FROM asset_audit x JOIN users u ON u.uid = x.user_id
                 WHERE x.asset_id = a.id)) AS contributors
FROM assets a
"""

ASSET_DRAFTS_WITH_OWNER_SQL = """
SELECT d.id, d.owner_id, d.status, u.initials AS owner_initials
FROM asset_drafts d LEFT JOIN users u ON u.uid = d.owner_id
"""

REVIEW_BACKLOG_SQL = """
SELECT (SELECT count(*) FROM asset_drafts WHERE status = 0) AS assets_in_review,
       (SELECT count(*) FROM link_drafts WHERE status = 0) AS links_in_review
"""

DRAFT_STATUS_COUNTS_SQL = """
SELECT u.uid,
  (SELECT count(*) FROM asset_drafts d WHERE d.owner_id = u.uid AND d.status = 0) AS asset_status_0,
  (SELECT count(*) FROM asset_drafts d WHERE d.owner_id = u.uid AND d.status = 1) AS asset_status_1,
  (SELECT count(*) FROM asset_drafts d WHERE d.owner_id = u.uid AND d.status = 2) AS asset_status_2,
  (SELECT count(*) FROM asset_drafts d WHERE d.owner_id = u.uid AND d.status = 3) AS asset_status_3,
  (SELECT count(*) FROM link_drafts d WHERE d.owner_id = u.uid AND d.status = 0) AS link_status_0,
  (SELECT count(*) FROM link_drafts d WHERE d.owner_id = u.uid AND d.status = 1) AS link_status_1,
  (SELECT count(*) FROM link_drafts d WHERE d.owner_id = u.uid AND d.status = 2) AS link_status_2,
  (SELECT count(*) FROM link_drafts d WHERE d.owner_id = u.uid AND d.status = 3) AS link_status_3
FROM users u
"""

USER_DRAFT_COUNTS_SQL = """
SELECT uid, username,
  (SELECT count(DISTINCT id) FROM asset_drafts d WHERE d.owner_id = u.uid) AS asset_drafts,
  (SELECT count(DISTINCT id) FROM link_drafts d WHERE d.owner_id = u.uid) AS link_drafts,
  row_number() OVER (ORDER BY id_min, uid) AS position
FROM users u
"""

USED_IDS_SQL = """
SELECT DISTINCT u.uid, x.id
FROM users u
JOIN (SELECT owner_id AS uid, id FROM asset_drafts
      UNION ALL SELECT user_id AS uid, asset_id AS id FROM asset_audit) x ON x.uid = u.uid
WHERE NOT (u.id_min = -1 AND u.id_max = -1) AND u.id_min <= u.id_max
  AND x.id BETWEEN u.id_min AND u.id_max
"""

LAST_USED_ID_SQL = f"""
SELECT u.uid, greatest(coalesce(max(x.id), u.id_min), u.id_min) AS last_used_id
FROM users u LEFT JOIN ({USED_IDS_SQL}) x ON x.uid = u.uid
GROUP BY u.uid, u.id_min
"""

NEXT_FREE_ID_SQL = f"""
WITH used AS ({USED_IDS_SQL}),
cand AS (
  SELECT u.uid, u.id_min, u.id_max,
    coalesce(
      (SELECT min(a.id) + 1 FROM used a
        WHERE a.uid = u.uid
          AND NOT EXISTS (SELECT 1 FROM used b WHERE b.uid = u.uid AND b.id = a.id + 1)
          AND NOT EXISTS (SELECT 1 FROM assets s WHERE s.id = a.id)),
      (SELECT max(id) + 1 FROM used a WHERE a.uid = u.uid),
      u.id_min) AS c
  FROM users u)
SELECT uid, CASE WHEN c BETWEEN id_min AND id_max THEN c ELSE -1 END AS next_id FROM cand
"""

REFERENCED_ASSETS_SQL = """
SELECT DISTINCT id FROM (
  SELECT asset_id AS id FROM links UNION ALL SELECT ref_asset_id FROM links
  UNION ALL SELECT asset_id FROM link_drafts UNION ALL SELECT ref_asset_id FROM link_drafts
  UNION ALL SELECT id FROM asset_drafts) WHERE id IS NOT NULL
"""

BLOCKED_LINK_DRAFTS_SQL = """
WITH f AS (
  SELECT d.id, d.owner_id, d.asset_id, d.ref_asset_id,
    d.asset_id IS NOT NULL AND d.asset_id NOT IN (SELECT id FROM assets)
      AND NOT EXISTS (SELECT 1 FROM asset_drafts x WHERE x.status = 0 AND x.id = d.asset_id AND x.owner_id = d.owner_id) AS asset_missing,
    d.ref_asset_id IS NOT NULL AND d.ref_asset_id NOT IN (SELECT id FROM assets)
      AND NOT EXISTS (SELECT 1 FROM asset_drafts x WHERE x.status = 0 AND x.id = d.ref_asset_id AND x.owner_id = d.owner_id) AS ref_asset_missing
  FROM link_drafts d WHERE d.status = 2)
SELECT id, owner_id, asset_id, asset_missing, ref_asset_id, ref_asset_missing FROM f WHERE asset_missing OR ref_asset_missing
"""

LINK_REVIEW_QUEUE_SQL = """
SELECT id, owner_id, status,
  asset_id IS NULL OR asset_id IN (SELECT id FROM assets) AS asset_ok,
  ref_asset_id IS NULL OR ref_asset_id IN (SELECT id FROM assets) AS ref_asset_ok,
  row_number() OVER (ORDER BY id, owner_id) AS position
FROM link_drafts WHERE status IN (0, 1)
"""

ASSET_REVIEW_QUEUE_SQL = """
SELECT id, owner_id, status, review_message, row_number() OVER (ORDER BY id, owner_id) AS position
FROM asset_drafts WHERE status IN (0, 1)
"""

OWN_DRAFTS_SQL = """
SELECT owner_id, kind, id, status, row_number() OVER (PARTITION BY owner_id, kind ORDER BY id) AS position
FROM (SELECT owner_id, 'asset' AS kind, id, status FROM asset_drafts
      UNION ALL SELECT owner_id, 'link', id, status FROM link_drafts)
"""

CONTRIBUTED_ASSETS_SQL = """
SELECT user_id, id, row_number() OVER (PARTITION BY user_id ORDER BY id) AS position
FROM (SELECT DISTINCT user_id, asset_id AS id FROM asset_audit WHERE asset_id IN (SELECT id FROM assets))
"""

CONTRIBUTED_LINKS_SQL = """
SELECT user_id, id, row_number() OVER (PARTITION BY user_id ORDER BY id) AS position
FROM (SELECT DISTINCT user_id, link_id AS id FROM link_audit WHERE link_id IN (SELECT id FROM links))
"""

FILTER_ID_RANGE_FROM_3000_SQL = "SELECT id FROM assets WHERE id >= 3000"

FILTER_EQUALS_RUDERE_SQL = """
SELECT 'asset' AS kind, id FROM assets WHERE existence = 'rudere'
UNION ALL SELECT 'link', id FROM links WHERE asset_id = 1000
"""

FILTER_CONTAINS_CROLLO_VALDI_SQL = r"""
SELECT id FROM assets
WHERE description ILIKE '%crollo%' ESCAPE '\' AND municipality ILIKE '%VALDI%' ESCAPE '\'
"""

SUGGEST_MUNICIPALITIES_SAN_SQL = r"""
SELECT row_number() OVER (ORDER BY municipality) AS position, municipality
FROM (SELECT DISTINCT municipality FROM assets WHERE municipality ILIKE 'san%' ESCAPE '\'
      ORDER BY municipality LIMIT 100)
"""

SUGGEST_TOPONYMS_LOC_SQL = r"""
SELECT row_number() OVER (ORDER BY toponym) AS position, toponym
FROM (SELECT DISTINCT toponym FROM assets WHERE toponym ILIKE 'loc. ca%' ESCAPE '\'
      ORDER BY toponym LIMIT 100)
"""

VOCABULARY_MAIN_ERA_SQL = """
SELECT row_number() OVER (ORDER BY row_order, name) AS position, name AS id, name AS value
FROM (SELECT DISTINCT name, row_order FROM vocabularies WHERE vocabulary = 'main_era')
"""

SORT_PAGE_TOPONYM_SQL = """
SELECT row_number() OVER (ORDER BY toponym DESC NULLS FIRST, id) AS position, id
FROM (SELECT id, toponym FROM assets ORDER BY toponym DESC NULLS FIRST, id LIMIT 50 OFFSET 100)
"""

ALL_FOOTPRINTS_SQL = """
SELECT id, CAST(NULL AS BIGINT) AS owner_id, geom FROM assets
UNION ALL SELECT id, owner_id, geom FROM asset_drafts
"""

FLIP_COORDINATES_SQL = """
SELECT gid, CASE WHEN centroid IS NULL THEN NULL ELSE [centroid[2], centroid[1]] END AS centroid_flipped FROM provinces
"""

LATEST_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY ts DESC, request_id DESC) AS position, ts, title, text
FROM (SELECT DISTINCT request_id, received_at AS ts, endpoint AS title, body AS text FROM requests
      ORDER BY ts DESC, request_id DESC LIMIT 100)
"""

BATCH_NEXT_IDS_SQL = f"""
SELECT r.request_id, r.actor_id, n.next_id
FROM (SELECT DISTINCT request_id, actor_id FROM requests WHERE endpoint = 'ids/next') r
LEFT JOIN ({NEXT_FREE_ID_SQL}) n ON n.uid = r.actor_id
"""

WITH_TOTAL_COUNT_MULINO_SQL = r"""
WITH m AS (SELECT id FROM assets WHERE name ILIKE '%mulino%' ESCAPE '\'),
p AS (SELECT id FROM m ORDER BY id DESC LIMIT 20 OFFSET 20)
SELECT id, (SELECT count(*) FROM m) AS total FROM p
UNION ALL SELECT NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM p)
"""

SEARCH_ASSETS_TORRE_SQL = r"""
WITH c AS (""" + ASSETS_WITH_CONTRIBUTORS_SQL + r"""),
m AS (SELECT a.*, c.contributors FROM assets a JOIN c USING (id) WHERE a.name ILIKE '%torre%' ESCAPE '\'),
p AS (SELECT * FROM m ORDER BY municipality ASC NULLS LAST, id LIMIT 10)
SELECT row_number() OVER (ORDER BY municipality ASC NULLS LAST, id) AS position,
       (SELECT count(*) FROM m) AS total, id,
       coalesce(name, '') AS name, coalesce(description, '') AS description, coalesce(origin_era, '') AS origin_era,
       coalesce(main_era, '') AS main_era, coalesce(toponym, '') AS toponym, coalesce(existence, '') AS existence,
       coalesce(municipality, '') AS municipality, coalesce(bibliography, '') AS bibliography, coalesce(notes, '') AS notes,
       coalesce(contributors, '') AS contributors
FROM p
"""

_ROLE_LISTS = """
SELECT {keys},
       list(role ORDER BY pos, role NULLS FIRST, ref_role NULLS FIRST) AS roles,
       list(ref_role ORDER BY pos, role NULLS FIRST, ref_role NULLS FIRST) AS ref_roles
FROM (SELECT DISTINCT {keys}, pos, role, ref_role FROM {table})
GROUP BY {keys}
"""

LINKS_WITH_ROLES_SQL = f"""
WITH r AS ({_ROLE_LISTS.format(keys="link_id", table="link_roles")}),
c AS (SELECT x.link_id, string_agg(DISTINCT u.initials, ', ' ORDER BY u.initials) AS contributors
      FROM link_audit x JOIN users u ON u.uid = x.user_id GROUP BY x.link_id)
SELECT l.id, coalesce(r.roles, []) AS roles, coalesce(r.ref_roles, []) AS ref_roles, c.contributors
FROM links l LEFT JOIN r ON r.link_id = l.id LEFT JOIN c ON c.link_id = l.id
"""

LINK_DRAFTS_WITH_ROLES_SQL = f"""
WITH r AS ({_ROLE_LISTS.format(keys="link_id, owner_id", table="link_draft_roles")})
SELECT d.id, d.owner_id, d.status, coalesce(r.roles, []) AS roles, coalesce(r.ref_roles, []) AS ref_roles, u.initials AS owner_initials
FROM link_drafts d
LEFT JOIN r ON r.link_id = d.id AND r.owner_id = d.owner_id
LEFT JOIN users u ON u.uid = d.owner_id
"""

PRESENT_ASSETS_SQL = f"""
WITH c AS ({ASSETS_WITH_CONTRIBUTORS_SQL})
SELECT a.id, coalesce(name, '') AS identificazione, coalesce(description, '') AS descrizione,
       coalesce(origin_era, '') AS macroEpocaOrig, coalesce(main_era, '') AS macroEpocaCar,
       coalesce(toponym, '') AS toponimo, coalesce(existence, '') AS esistenza, coalesce(municipality, '') AS comune,
       coalesce(bibliography, '') AS bibliografia, coalesce(notes, '') AS note, coalesce(c.contributors, '') AS schedatori_iniziali,
       '' AS id_utente, '' AS status, '' AS msg_validatore, CAST(NULL AS VARCHAR) AS geojson, CAST(NULL AS VARCHAR) AS centroid
FROM assets a JOIN c USING (id)
"""

_TRIM = "' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)"

NORMALIZE_BLANKS_SQL = "SELECT id, " + ", ".join(
    f"nullif(trim({c}, {_TRIM}), '') AS {c}"
    for c in ["name", "description", "origin_era", "main_era", "toponym", "existence", "municipality", "bibliography", "notes"]
) + ", geom FROM assets"

USER_DASHBOARD_SQL = f"""
WITH l AS ({LAST_USED_ID_SQL}), s AS ({DRAFT_STATUS_COUNTS_SQL}), b AS ({REVIEW_BACKLOG_SQL})
SELECT u.uid, u.role, u.initials, u.id_min, u.id_max, l.last_used_id,
       s.asset_status_0, s.asset_status_1, s.asset_status_2, s.asset_status_3,
       s.link_status_0, s.link_status_1, s.link_status_2, s.link_status_3,
       b.assets_in_review, b.links_in_review
FROM users u JOIN l USING (uid) JOIN s USING (uid) CROSS JOIN b
"""

ASSET_CHANGE_HISTORY_SQL = """
SELECT a.id, row_number() OVER (PARTITION BY a.id ORDER BY a.ts, a.user_id) AS change_no, a.ts, a.user_id, u.initials
FROM (SELECT DISTINCT asset_id AS id, user_id, ts FROM asset_audit WHERE asset_id IN (SELECT id FROM assets)) a
LEFT JOIN users u ON u.uid = a.user_id
"""


def _vocab_rule(table: str, key: str, column: str, vocabulary: str) -> str:
    return (
        f"SELECT '{table}', {key}, 'vocab:{column}' FROM {table} WHERE {column} IS NOT NULL "
        f"AND {column} NOT IN (SELECT name FROM vocabularies WHERE vocabulary = '{vocabulary}')"
    )


def _len_rule(table: str, key: str, column: str, limit: int) -> str:
    return f"SELECT '{table}', {key}, 'len:{column}' FROM {table} WHERE length({column}) > {limit}"


def _fk_rule(table: str, key: str, column: str, target: str, target_col: str) -> str:
    return (
        f"SELECT '{table}', {key}, 'fk:{column}' FROM {table} "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {target_col} FROM {target} WHERE {target_col} IS NOT NULL)"
    )


_K = {
    "assets": "CAST(id AS VARCHAR)",
    "asset_drafts": "concat_ws('/', id, owner_id)",
    "asset_audit": "concat_ws('/', user_id, asset_id)",
    "links": "CAST(id AS VARCHAR)",
    "link_drafts": "concat_ws('/', id, owner_id)",
    "link_roles": "concat_ws('/', link_id, pos)",
    "link_draft_roles": "concat_ws('/', link_id, pos, owner_id)",
    "link_audit": "concat_ws('/', user_id, link_id)",
    "users": "CAST(uid AS VARCHAR)",
}

CATALOGUE_INTEGRITY_REPORT_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    [
        "SELECT 'assets', CAST(id AS VARCHAR), 'pk' FROM assets GROUP BY id HAVING count(*) > 1",
        "SELECT 'links', CAST(id AS VARCHAR), 'pk' FROM links GROUP BY id HAVING count(*) > 1",
        "SELECT 'users', CAST(uid AS VARCHAR), 'pk' FROM users GROUP BY uid HAVING count(*) > 1",
        "SELECT 'asset_drafts', concat_ws('/', id, owner_id), 'pk' FROM asset_drafts GROUP BY id, owner_id HAVING count(*) > 1",
        "SELECT 'link_drafts', concat_ws('/', id, owner_id), 'pk' FROM link_drafts GROUP BY id, owner_id HAVING count(*) > 1",
        _fk_rule("asset_audit", _K["asset_audit"], "asset_id", "assets", "id"),
        _fk_rule("asset_audit", _K["asset_audit"], "user_id", "users", "uid"),
        _fk_rule("link_audit", _K["link_audit"], "link_id", "links", "id"),
        _fk_rule("link_audit", _K["link_audit"], "user_id", "users", "uid"),
        _fk_rule("link_roles", _K["link_roles"], "link_id", "links", "id"),
        "SELECT 'link_draft_roles', " + _K["link_draft_roles"] + ", 'fk:link_id' FROM link_draft_roles r "
        "WHERE link_id IS NOT NULL AND owner_id IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM link_drafts d WHERE d.id = r.link_id AND d.owner_id = r.owner_id)",
        _fk_rule("link_draft_roles", _K["link_draft_roles"], "owner_id", "users", "uid"),
        _fk_rule("links", _K["links"], "asset_id", "assets", "id"),
        _fk_rule("links", _K["links"], "ref_asset_id", "assets", "id"),
        _fk_rule("asset_drafts", _K["asset_drafts"], "owner_id", "users", "uid"),
        _fk_rule("link_drafts", _K["link_drafts"], "owner_id", "users", "uid"),
        _fk_rule("link_drafts", _K["link_drafts"], "asset_owner_id", "users", "uid"),
        _fk_rule("link_drafts", _K["link_drafts"], "ref_asset_owner_id", "users", "uid"),
    ]
    + [_vocab_rule(t, _K[t], c, c) for t in ("assets", "asset_drafts") for c in ("existence", "origin_era", "main_era")]
    + [_len_rule(t, _K[t], c, 254) for t in ("assets", "asset_drafts") for c in ("existence", "origin_era", "main_era", "toponym", "municipality")]
    + [_vocab_rule(t, _K[t], c, c) for t in ("links", "link_drafts") for c in ("function", "date_kind")]
    + [_len_rule(t, _K[t], c, 254) for t in ("links", "link_drafts") for c in ("function", "date_kind")]
    + [_vocab_rule(t, _K[t], c, "role") for t in ("link_roles", "link_draft_roles") for c in ("role", "ref_role")]
    + [_len_rule(t, _K[t], c, 254) for t in ("link_roles", "link_draft_roles") for c in ("role", "ref_role")]
    + [_len_rule("users", _K["users"], c, n) for c, n in (("username", 50), ("first_name", 40), ("last_name", 40), ("role", 20), ("initials", 20))]
) + "\n)"

_ASSET_FIELDS = ("name", "description", "origin_era", "main_era", "toponym", "existence", "municipality", "bibliography", "notes")
_LINK_FIELDS = ("asset_id", "ref_asset_id", "name", "ref_name", "date_ante", "date_post", "date_kind", "function", "bibliography", "notes")


def _changed(kind: str, drafts: str, approved: str, field: str, old: str, new: str) -> str:
    return (
        f"SELECT '{kind}' AS kind, d.id, d.owner_id, '{field}' AS field, {old} AS approved_value, {new} AS draft_value"
        f" FROM {drafts} d JOIN {approved} a ON a.id = d.id WHERE a.{field} IS DISTINCT FROM d.{field}"
    )


DRAFT_CHANGES_SQL = f"""
WITH r AS (SELECT link_id, list(role ORDER BY pos, role NULLS FIRST, ref_role NULLS FIRST) AS roles,
                  list(ref_role ORDER BY pos, role NULLS FIRST, ref_role NULLS FIRST) AS ref_roles
             FROM (SELECT DISTINCT link_id, pos, role, ref_role FROM link_roles) GROUP BY link_id),
     dr AS (SELECT link_id, owner_id, list(role ORDER BY pos, role NULLS FIRST, ref_role NULLS FIRST) AS roles,
                   list(ref_role ORDER BY pos, role NULLS FIRST, ref_role NULLS FIRST) AS ref_roles
              FROM (SELECT DISTINCT link_id, owner_id, pos, role, ref_role FROM link_draft_roles) GROUP BY link_id, owner_id),
     la AS (SELECT links.*, coalesce(r.roles, []) AS roles, coalesce(r.ref_roles, []) AS ref_roles
              FROM links LEFT JOIN r ON r.link_id = links.id),
     ld AS (SELECT l.*, coalesce(dr.roles, []) AS roles, coalesce(dr.ref_roles, []) AS ref_roles
              FROM link_drafts l LEFT JOIN dr ON dr.link_id = l.id AND dr.owner_id = l.owner_id)
{" UNION ALL ".join(
    [_changed("asset", "asset_drafts", "assets", f, f"a.{f}", f"d.{f}") for f in _ASSET_FIELDS]
    + [_changed("asset", "asset_drafts", "assets", "geom", "NULL", "NULL")]
    + [_changed("link", "ld", "la", f, f"a.{f}::VARCHAR", f"d.{f}::VARCHAR") for f in _LINK_FIELDS]
    + [_changed("link", "ld", "la", f, f"to_json(a.{f})::VARCHAR", f"to_json(d.{f})::VARCHAR") for f in ("roles", "ref_roles")]
)}
"""

ASSET_NETWORKS_SQL = """
WITH RECURSIVE
  pair AS (SELECT DISTINCT l.asset_id AS a, l.ref_asset_id AS b FROM links l
            JOIN assets x ON x.id = l.asset_id JOIN assets y ON y.id = l.ref_asset_id WHERE l.asset_id <> l.ref_asset_id),
  both_ways AS (SELECT a, b FROM pair UNION SELECT b, a FROM pair),
  reached AS (SELECT a AS id, a AS other FROM both_ways UNION SELECT r.id, w.b FROM reached r JOIN both_ways w ON w.a = r.other),
  member AS (SELECT id, min(other) AS network_id, count(DISTINCT other) AS network_size FROM reached GROUP BY id)
SELECT m.id, m.network_id, m.network_size, (SELECT count(*) FROM both_ways w WHERE w.a = m.id) AS partners FROM member m
"""
