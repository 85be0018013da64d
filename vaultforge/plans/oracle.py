"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the tables as views named after them. The SQL takes a
different, brute-force route from the Spark plans (for example, counts over
time test every row against every load time), so agreement is a real check.
Queries whose result is not fixed (which duplicate survives, sampled rows,
approximate counts, jobs that write) have no entry.
"""

# A text is a number: optional sign, digits with optional fraction, optional exponent.
NUMBER_RE = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def _num(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '{NUMBER_RE}'), false)"


def _whole(c: str) -> str:
    return f"CASE WHEN {_num(c)} THEN TRY_CAST(TRY_CAST(trim({c}) AS DECIMAL(38,0)) AS BIGINT) END"


CLEANSED_SQL = f"""
SELECT batch_id, lower(name) AS name, id, brewery_id, cat_id, style_id,
       CASE WHEN {_num('alcohol_by_volume')} THEN TRY_CAST(trim(alcohol_by_volume) AS DECIMAL(4,2)) END
         AS alcohol_by_volume,
       {_whole('international_bitterness_units')} AS international_bitterness_units,
       {_whole('standard_reference_method')} AS standard_reference_method,
       lower(description) AS description, lower(style) AS style, lower(category) AS category,
       lower(brewer) AS brewer, lower(address) AS address, lower(city) AS city,
       lower(state) AS state, lower(country) AS country,
       max(coordinates) AS coordinates, website
FROM beer_feed
WHERE {_num('id')} AND {_num('brewery_id')}
GROUP BY ALL
"""

_B1 = "(SELECT snapshot_at FROM load_batches WHERE batch_id = 1)"
_KEYS1 = f"(SELECT DISTINCT id, brewery_id FROM ({CLEANSED_SQL}) WHERE batch_id = 1)"


def _view(valid: str, known: str = "true", names: str = "{}") -> str:
    """Pairs with the attributes of both sides. ``valid`` selects satellite rows, ``known`` hub and
    link rows, and ``names`` makes the tables' names."""

    def attributes(entity: str, columns: str) -> str:
        hub, sat = names.format(f"hub_{entity}"), names.format(f"sat_{entity}")
        return f"""(SELECT ids.hash_key AS {entity}_hash_key, ids.id AS {entity}_id, {columns}
      FROM (SELECT hash_key, id FROM {hub} WHERE {known}) ids
      JOIN (SELECT hash_key, {columns} FROM {sat} WHERE {valid}) versions USING (hash_key))"""

    return f"""
SELECT brewery_id, brewer, city, beer_id, name, style
FROM (SELECT hash_key FROM {names.format('satl_brewery_beer')} WHERE {valid}) periods
JOIN (SELECT hash_key, brewery_hash_key, beer_hash_key FROM {names.format('link_brewery_beer')} WHERE {known}) pairs
  USING (hash_key)
JOIN {attributes('beer', 'name, style')} beers USING (beer_hash_key)
JOIN {attributes('brewery', 'brewer, city')} breweries USING (brewery_hash_key)
"""


_AT = "TIMESTAMP '2023-05-15 00:00:00'"
_KNOWN_AT = f"valid_from <= {_AT}"
_VALID_AT = f"{_KNOWN_AT} AND (valid_to IS NULL OR {_AT} < valid_to)"

ORACLE_SQL: dict[str, str] = {
    "stage_cleanse": CLEANSED_SQL,
    "quarantine_bad_feed_rows": f"""
SELECT batch_id, extracted_at, id, brewery_id, name,
       CASE WHEN NOT {_num('id')} AND NOT {_num('brewery_id')} THEN 'bad_both'
            WHEN NOT {_num('id')} THEN 'bad_id' ELSE 'bad_brewery_id' END AS reason
FROM beer_feed WHERE NOT ({_num('id')} AND {_num('brewery_id')})
""",
    "feed_key_conflicts": f"""
SELECT batch_id, id, brewery_id, count(*) AS variants FROM ({CLEANSED_SQL})
GROUP BY ALL HAVING count(*) >= 2
""",
    "brewery_payload_conflicts": f"""
SELECT batch_id, brewery_id, count(*) AS payloads, count(DISTINCT city) AS cities
FROM (SELECT DISTINCT batch_id, brewery_id, brewer, address, city, state, country, coordinates, website
      FROM ({CLEANSED_SQL}))
GROUP BY ALL HAVING count(*) >= 2
""",
    "hash_keys": f"""
SELECT DISTINCT batch_id, id, brewery_id, md5(id) AS beer_hash_key, md5(brewery_id) AS brewery_hash_key,
       md5(brewery_id || ';' || id) AS link_hash_key
FROM ({CLEANSED_SQL})
""",
    "hash_sql_function": f"""
SELECT DISTINCT batch_id, id, brewery_id, md5(coalesce(id, '')) AS sql_beer_hash,
       md5(coalesce(brewery_id, '') || ';' || coalesce(id, '')) AS sql_link_hash
FROM ({CLEANSED_SQL})
""",
    "staged_sorted_by_id": f"""
SELECT batch_id, id, brewery_id,
       row_number() OVER (PARTITION BY batch_id ORDER BY id COLLATE "C", brewery_id COLLATE "C") AS position
FROM (SELECT DISTINCT batch_id, id, brewery_id FROM ({CLEANSED_SQL}))
""",
    "add_column": f"SELECT *, CAST(NULL AS BIGINT) AS pk FROM ({CLEANSED_SQL})",
    "drop_column": f"SELECT * EXCLUDE (standard_reference_method) FROM ({CLEANSED_SQL})",
    "load_date_text": """
SELECT batch_id, strftime(snapshot_at, '%Y-%m-%d %H:%M:%S') AS load_date,
       CAST(strftime(snapshot_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS load_ts
FROM load_batches
""",
    "hub_beer_load": f"""
SELECT md5(id) AS hash_key, {_B1} AS valid_from, 'beer_database' AS source, {_whole('id')} AS id
FROM (SELECT DISTINCT id FROM {_KEYS1}) WHERE md5(id) NOT IN (SELECT hash_key FROM hub_beer)
""",
    "hub_brewery_load": f"""
SELECT md5(brewery_id) AS hash_key, {_B1} AS valid_from, 'beer_database' AS source,
       {_whole('brewery_id')} AS id
FROM (SELECT DISTINCT brewery_id FROM {_KEYS1}) WHERE md5(brewery_id) NOT IN (SELECT hash_key FROM hub_brewery)
""",
    "link_brewery_beer_load": f"""
SELECT md5(brewery_id || ';' || id) AS hash_key, {_B1} AS valid_from, 'beer_database' AS source,
       md5(brewery_id) AS brewery_hash_key, md5(id) AS beer_hash_key
FROM {_KEYS1} WHERE md5(brewery_id || ';' || id) NOT IN (SELECT hash_key FROM link_brewery_beer)
""",
    "effectivity_open": f"""
SELECT DISTINCT md5(brewery_id || ';' || id) AS hash_key, {_B1} AS valid_from,
       CAST(NULL AS TIMESTAMP) AS valid_to, 'beer_database' AS source
FROM {_KEYS1}
WHERE md5(brewery_id || ';' || id) NOT IN (SELECT hash_key FROM satl_brewery_beer WHERE valid_to IS NULL)
""",
    "effectivity_close": f"""
SELECT hash_key, valid_from,
       CASE WHEN valid_to IS NULL AND NOT EXISTS (
              SELECT 1 FROM {_KEYS1} k WHERE md5(k.brewery_id || ';' || k.id) = s.hash_key)
            THEN {_B1} ELSE valid_to END AS valid_to, source
FROM satl_brewery_beer s
""",
    "sat_close_deleted": f"""
SELECT hash_key, valid_from,
       CASE WHEN valid_to IS NULL AND NOT EXISTS (SELECT 1 FROM {_KEYS1} k WHERE md5(k.id) = s.hash_key)
            THEN {_B1} ELSE valid_to END AS valid_to,
       source, name, alcohol_by_volume, international_bitterness_units, description, style, category
FROM sat_beer s
""",
    "current_view": _view("valid_to IS NULL"),
    "as_of_view": _view(_VALID_AT, _KNOWN_AT),
    "sat_current": "SELECT * FROM sat_beer WHERE valid_to IS NULL",
    "beer_history": "SELECT *, valid_to IS NULL AS is_current FROM sat_beer WHERE hash_key = md5('6')",
    "brewery_history": "SELECT *, valid_to IS NULL AS is_current FROM sat_brewery WHERE hash_key = md5('1')",
    "find_beer_by_name": """
SELECT s.hash_key, h.id AS beer_id, s.valid_from, s.valid_to, s.name, s.style
FROM sat_beer s LEFT JOIN hub_beer h ON h.hash_key = s.hash_key WHERE s.name = 'hazy otter ipa'
""",
    "beer_brewery_periods": """
SELECT (SELECT min(id) FROM hub_brewery hb WHERE hb.hash_key = l.brewery_hash_key) AS brewery_id,
       e.hash_key AS link_hash_key, e.valid_from, e.valid_to, e.valid_to IS NULL AS is_current
FROM satl_brewery_beer e
JOIN (SELECT DISTINCT hash_key, brewery_hash_key FROM link_brewery_beer WHERE beer_hash_key = md5('6')) l
  ON l.hash_key = e.hash_key
""",
    "bridge_current_brewery_beer": """
SELECT l.hash_key AS link_hash_key,
       (SELECT min(id) FROM hub_brewery h WHERE h.hash_key = l.brewery_hash_key) AS brewery_id,
       (SELECT min(id) FROM hub_beer h WHERE h.hash_key = l.beer_hash_key) AS beer_id,
       (SELECT max(valid_from) FROM satl_brewery_beer e WHERE e.hash_key = l.hash_key AND e.valid_to IS NULL)
         AS effective_from
FROM (SELECT DISTINCT hash_key, brewery_hash_key, beer_hash_key FROM link_brewery_beer) l
WHERE EXISTS (SELECT 1 FROM satl_brewery_beer e WHERE e.hash_key = l.hash_key AND e.valid_to IS NULL)
""",
    "beers_per_brewery_current": """
SELECT b.id AS brewery_id,
       (SELECT count(DISTINCT l.beer_hash_key) FROM link_brewery_beer l
         WHERE l.brewery_hash_key IN (SELECT hash_key FROM hub_brewery h2 WHERE h2.id = b.id
                                      AND EXISTS (SELECT 1 FROM sat_brewery s WHERE s.hash_key = h2.hash_key
                                                  AND s.valid_to IS NULL))
           AND EXISTS (SELECT 1 FROM satl_brewery_beer e WHERE e.hash_key = l.hash_key AND e.valid_to IS NULL)
           AND EXISTS (SELECT 1 FROM sat_beer s WHERE s.hash_key = l.beer_hash_key AND s.valid_to IS NULL)
       ) AS beers
FROM (SELECT DISTINCT id FROM hub_brewery h
      WHERE EXISTS (SELECT 1 FROM sat_brewery s WHERE s.hash_key = h.hash_key AND s.valid_to IS NULL)) b
""",
    "dim_beer_scd2": """
SELECT (SELECT min(id) FROM hub_beer h WHERE h.hash_key = s.hash_key) AS beer_id, s.hash_key,
       dense_rank() OVER (PARTITION BY s.hash_key ORDER BY s.valid_from) AS version_no,
       s.valid_from, s.valid_to, s.valid_to IS NULL AS is_current, s.name, s.alcohol_by_volume,
       s.international_bitterness_units, s.style, s.category
FROM sat_beer s
""",
    "deleted_beers": """
SELECT s.hash_key, (SELECT min(id) FROM hub_beer h WHERE h.hash_key = s.hash_key) AS beer_id,
       max(valid_to) AS deleted_at, count(*) AS versions
FROM sat_beer s GROUP BY s.hash_key HAVING count(*) FILTER (WHERE valid_to IS NULL) = 0
""",
    "sat_beer_changed_columns": """
SELECT r.hash_key, p.valid_from AS previous_from, r.valid_from,
       list_filter([
         CASE WHEN p.name IS DISTINCT FROM r.name THEN 'name' END,
         CASE WHEN p.alcohol_by_volume IS DISTINCT FROM r.alcohol_by_volume THEN 'alcohol_by_volume' END,
         CASE WHEN p.international_bitterness_units IS DISTINCT FROM r.international_bitterness_units
              THEN 'international_bitterness_units' END,
         CASE WHEN p.description IS DISTINCT FROM r.description THEN 'description' END,
         CASE WHEN p.style IS DISTINCT FROM r.style THEN 'style' END,
         CASE WHEN p.category IS DISTINCT FROM r.category THEN 'category' END], lambda x: x IS NOT NULL)
         AS changed_columns,
       CAST(len(changed_columns) AS INTEGER) AS changes
FROM sat_beer p JOIN sat_beer r ON p.hash_key = r.hash_key AND p.valid_to = r.valid_from
""",
    "style_mix_over_loads": """
SELECT t.as_of, s.style, count(DISTINCT s.hash_key) AS beers
FROM (SELECT DISTINCT valid_from AS as_of FROM sat_beer) t
JOIN sat_beer s ON s.valid_from <= t.as_of AND (s.valid_to IS NULL OR t.as_of < s.valid_to)
GROUP BY ALL
""",
    "as_of_counts": """
WITH t AS (SELECT DISTINCT valid_from AS as_of FROM (
    SELECT valid_from FROM sat_beer UNION ALL SELECT valid_from FROM sat_brewery
    UNION ALL SELECT valid_from FROM satl_brewery_beer))
SELECT as_of,
  (SELECT count(DISTINCT hash_key) FROM sat_beer s
    WHERE s.valid_from <= as_of AND (s.valid_to IS NULL OR as_of < s.valid_to)) AS beers,
  (SELECT count(DISTINCT hash_key) FROM sat_brewery s
    WHERE s.valid_from <= as_of AND (s.valid_to IS NULL OR as_of < s.valid_to)) AS breweries,
  (SELECT count(DISTINCT hash_key) FROM satl_brewery_beer s
    WHERE s.valid_from <= as_of AND (s.valid_to IS NULL OR as_of < s.valid_to)) AS pairs
FROM t
""",
    "point_in_time_beer": """
WITH t AS (SELECT DISTINCT valid_from AS as_of FROM sat_beer),
     k AS (SELECT hash_key, min(valid_from) AS first_seen, min(id) AS beer_id FROM hub_beer GROUP BY hash_key)
SELECT k.hash_key, k.beer_id, t.as_of,
       (SELECT max(s.valid_from) FROM sat_beer s WHERE s.hash_key = k.hash_key AND s.valid_from <= t.as_of
          AND (s.valid_to IS NULL OR t.as_of < s.valid_to)) AS sat_valid_from
FROM k JOIN t ON t.as_of >= k.first_seen
""",
    "brewery_moves": """
WITH p AS (
  SELECT l.beer_hash_key, l.brewery_hash_key, e.valid_from,
         lag(l.brewery_hash_key) OVER (PARTITION BY l.beer_hash_key
                                       ORDER BY e.valid_from, l.brewery_hash_key) AS prev
  FROM satl_brewery_beer e
  JOIN (SELECT DISTINCT hash_key, brewery_hash_key, beer_hash_key FROM link_brewery_beer) l
    ON l.hash_key = e.hash_key)
SELECT (SELECT min(id) FROM hub_beer h WHERE h.hash_key = p.beer_hash_key) AS beer_id,
       (SELECT min(id) FROM hub_brewery h WHERE h.hash_key = p.prev) AS from_brewery_id,
       (SELECT min(id) FROM hub_brewery h WHERE h.hash_key = p.brewery_hash_key) AS to_brewery_id,
       p.valid_from AS moved_at
FROM p WHERE p.prev IS NOT NULL AND p.prev <> p.brewery_hash_key
""",
    "returning_keys": """
WITH iv AS (SELECT DISTINCT hash_key, valid_from, valid_to FROM sat_beer)
SELECT DISTINCT a.hash_key, (SELECT min(id) FROM hub_beer h WHERE h.hash_key = a.hash_key) AS beer_id,
       a.valid_to AS gap_from,
       (SELECT min(c.valid_from) FROM iv c WHERE c.hash_key = a.hash_key AND c.valid_from > a.valid_to) AS gap_to
FROM iv a
WHERE a.valid_to IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM iv b WHERE b.hash_key = a.hash_key AND b.valid_from <= a.valid_to
                  AND (b.valid_to IS NULL OR b.valid_to > a.valid_to))
  AND EXISTS (SELECT 1 FROM iv c WHERE c.hash_key = a.hash_key AND c.valid_from > a.valid_to)
""",
    "load_statistics": """
WITH t AS (SELECT DISTINCT valid_from AS load_ts FROM (
    SELECT valid_from FROM hub_beer UNION ALL SELECT valid_from FROM hub_brewery
    UNION ALL SELECT valid_from FROM link_brewery_beer UNION ALL SELECT valid_from FROM sat_beer
    UNION ALL SELECT valid_from FROM sat_brewery UNION ALL SELECT valid_from FROM satl_brewery_beer)),
rows AS (
    SELECT 'hub_beer' AS table_name, valid_from, CAST(NULL AS TIMESTAMP) AS valid_to FROM hub_beer
    UNION ALL SELECT 'hub_brewery', valid_from, NULL FROM hub_brewery
    UNION ALL SELECT 'link_brewery_beer', valid_from, NULL FROM link_brewery_beer
    UNION ALL SELECT 'sat_beer', valid_from, valid_to FROM sat_beer
    UNION ALL SELECT 'sat_brewery', valid_from, valid_to FROM sat_brewery
    UNION ALL SELECT 'satl_brewery_beer', valid_from, valid_to FROM satl_brewery_beer),
names AS (SELECT DISTINCT table_name FROM rows)
SELECT t.load_ts, n.table_name,
  (SELECT count(*) FROM rows r WHERE r.table_name = n.table_name AND r.valid_from = t.load_ts) AS added,
  CASE WHEN n.table_name LIKE 'sat%' THEN
    (SELECT count(*) FROM rows r WHERE r.table_name = n.table_name AND r.valid_to = t.load_ts) END AS closed,
  CASE WHEN n.table_name LIKE 'sat%' THEN
    (SELECT count(*) FROM rows r WHERE r.table_name = n.table_name AND r.valid_from <= t.load_ts
       AND (r.valid_to IS NULL OR r.valid_to > t.load_ts)) END AS open_after
FROM t CROSS JOIN names n
""",
    "feed_snapshot_diff": f"""
WITH c AS ({CLEANSED_SQL}),
sets AS (SELECT batch_id, id, list_sort(list(DISTINCT {{'b': brewery_id, 'n': name, 'a': alcohol_by_volume,
           'i': international_bitterness_units, 'd': description, 's': style, 'c': category}})) AS s
         FROM c GROUP BY batch_id, id),
ord AS (SELECT batch_id, lead(batch_id) OVER (ORDER BY snapshot_at, batch_id) AS nxt FROM load_batches),
cur AS (SELECT s.* FROM sets s WHERE s.batch_id IN (SELECT nxt FROM ord WHERE nxt IS NOT NULL)),
prev AS (SELECT o.nxt AS batch_id, s.id, s.s FROM sets s JOIN ord o ON o.batch_id = s.batch_id
         WHERE o.nxt IS NOT NULL)
SELECT coalesce(cur.batch_id, prev.batch_id) AS batch_id, coalesce(cur.id, prev.id) AS id,
       CASE WHEN prev.id IS NULL THEN 'inserted' WHEN cur.id IS NULL THEN 'deleted' ELSE 'changed' END AS change
FROM cur FULL JOIN prev ON cur.batch_id = prev.batch_id AND cur.id = prev.id
WHERE prev.id IS NULL OR cur.id IS NULL OR cur.s IS DISTINCT FROM prev.s
""",
}

_SATS = """
    SELECT 'sat_beer' AS t, hash_key, valid_from, valid_to FROM sat_beer
    UNION ALL SELECT 'sat_brewery', hash_key, valid_from, valid_to FROM sat_brewery
    UNION ALL SELECT 'satl_brewery_beer', hash_key, valid_from, valid_to FROM satl_brewery_beer"""

ORACLE_SQL["vault_audit"] = f"""
WITH hubs AS (SELECT 'hub_beer' AS t, hash_key, id FROM hub_beer
              UNION ALL SELECT 'hub_brewery', hash_key, id FROM hub_brewery),
sats AS ({_SATS}),
numbered AS (SELECT row_number() OVER () AS rid, * FROM sats)
SELECT 'duplicate_key' AS "check", t AS table_name, hash_key, count(*) AS rows
FROM (SELECT t, hash_key FROM hubs UNION ALL SELECT 'link_brewery_beer', hash_key FROM link_brewery_beer)
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'multiple_open', t, hash_key, count(*) FROM sats WHERE valid_to IS NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'overlap', a.t, a.hash_key, count(*) FROM numbered a JOIN numbered b
  ON a.t = b.t AND a.hash_key = b.hash_key AND a.rid < b.rid
 AND greatest(a.valid_from, b.valid_from)
     < least(coalesce(a.valid_to, TIMESTAMP '9999-12-31'), coalesce(b.valid_to, TIMESTAMP '9999-12-31'))
GROUP BY ALL
UNION ALL
SELECT 'inverted', t, hash_key, count(*) FROM sats WHERE valid_to <= valid_from GROUP BY ALL
UNION ALL
SELECT 'orphan', 'sat_beer', hash_key, count(*) FROM sat_beer s
WHERE NOT EXISTS (SELECT 1 FROM hub_beer h WHERE h.hash_key = s.hash_key) GROUP BY ALL
UNION ALL
SELECT 'orphan', 'sat_brewery', hash_key, count(*) FROM sat_brewery s
WHERE NOT EXISTS (SELECT 1 FROM hub_brewery h WHERE h.hash_key = s.hash_key) GROUP BY ALL
UNION ALL
SELECT 'orphan', 'satl_brewery_beer', hash_key, count(*) FROM satl_brewery_beer s
WHERE NOT EXISTS (SELECT 1 FROM link_brewery_beer l WHERE l.hash_key = s.hash_key) GROUP BY ALL
UNION ALL
SELECT 'orphan', 'link_brewery_beer', hash_key, count(*) FROM link_brewery_beer l
WHERE NOT EXISTS (SELECT 1 FROM hub_brewery h WHERE h.hash_key = l.brewery_hash_key)
   OR NOT EXISTS (SELECT 1 FROM hub_beer h WHERE h.hash_key = l.beer_hash_key)
GROUP BY ALL
UNION ALL
SELECT 'bad_hash', t, hash_key, count(*) FROM hubs
WHERE hash_key IS DISTINCT FROM md5(CAST(id AS VARCHAR)) GROUP BY ALL
"""

# Raw feed columns and which of them must hold numbers, for the quality report.
_RAW_COLUMNS = (
    "name", "id", "brewery_id", "cat_id", "style_id", "alcohol_by_volume",
    "international_bitterness_units", "standard_reference_method", "description", "style",
    "category", "brewer", "address", "city", "state", "country", "coordinates", "website",
)
_NUMERIC_RAW = ("id", "brewery_id", "alcohol_by_volume", "international_bitterness_units",
                "standard_reference_method")


def _quality(c: str) -> str:
    bad = (
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') <> '' AND NOT {_num(c)})"
        if c in _NUMERIC_RAW else "CAST(NULL AS BIGINT)"
    )
    return f"""SELECT batch_id, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') AS blanks,
       {bad} AS bad_numbers, CAST(max(length({c})) AS BIGINT) AS max_length
FROM beer_feed GROUP BY batch_id"""


ORACLE_SQL["feed_quality_report"] = "\nUNION ALL\n".join(_quality(c) for c in _RAW_COLUMNS)

ORACLE_SQL["point_in_time_brewery"] = """
WITH t AS (SELECT DISTINCT valid_from AS as_of FROM sat_brewery),
     k AS (SELECT hash_key, min(valid_from) AS first_seen, min(id) AS brewery_id FROM hub_brewery GROUP BY hash_key)
SELECT k.hash_key, k.brewery_id, t.as_of,
       (SELECT max(s.valid_from) FROM sat_brewery s WHERE s.hash_key = k.hash_key AND s.valid_from <= t.as_of
          AND (s.valid_to IS NULL OR t.as_of < s.valid_to)) AS sat_valid_from
FROM k JOIN t ON t.as_of >= k.first_seen
"""

ORACLE_SQL["dim_brewery_scd2"] = """
SELECT (SELECT min(id) FROM hub_brewery h WHERE h.hash_key = s.hash_key) AS brewery_id, s.hash_key,
       dense_rank() OVER (PARTITION BY s.hash_key ORDER BY s.valid_from) AS version_no,
       s.valid_from, s.valid_to, s.valid_to IS NULL AS is_current,
       s.brewer, s.address, s.city, s.state, s.country, s.coordinates, s.website
FROM sat_brewery s
"""

_BREWERY_GROUP = ("source", "brewer", "address", "city", "state", "country", "coordinates", "website")


def _same(a: str, b: str) -> str:
    return " AND ".join([f"{a}.hash_key = {b}.hash_key"]
                        + [f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in _BREWERY_GROUP])


ORACLE_SQL["compact_satellite_versions"] = f"""
WITH RECURSIVE r AS (SELECT DISTINCT * FROM sat_brewery),
starts AS (
  SELECT * FROM r
  WHERE NOT EXISTS (SELECT 1 FROM r p WHERE {_same('p', 'r')} AND p.valid_to = r.valid_from)),
chain AS (
  SELECT hash_key, {', '.join(_BREWERY_GROUP)}, valid_from AS start_from, valid_to AS cur_to FROM starts
  UNION
  SELECT c.hash_key, {', '.join('c.' + x for x in _BREWERY_GROUP)}, c.start_from, n.valid_to
  FROM chain c JOIN r n ON {_same('n', 'c')} AND n.valid_from = c.cur_to)
SELECT hash_key, start_from AS valid_from,
       CASE WHEN count(*) FILTER (WHERE cur_to IS NULL) > 0 THEN NULL ELSE max(cur_to) END AS valid_to,
       {', '.join(_BREWERY_GROUP)}
FROM chain
GROUP BY hash_key, start_from, {', '.join(_BREWERY_GROUP)}
"""

# Staging keeps, per (batch, id, brewery id), the smallest cleansed row: all other
# columns ascending, NULLs first.
_OTHER = ("name", "cat_id", "style_id", "alcohol_by_volume", "international_bitterness_units",
          "standard_reference_method", "description", "style", "category", "brewer", "address",
          "city", "state", "country", "coordinates", "website")
DEDUPED_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, id, brewery_id
                               ORDER BY {', '.join(c + ' NULLS FIRST' for c in _OTHER)}) AS rn
  FROM ({CLEANSED_SQL}))
WHERE rn = 1
"""
_STAGED1 = f"(SELECT * FROM ({DEDUPED_SQL}) WHERE batch_id = 1)"
_BEER_PAYLOAD = ("name", "alcohol_by_volume", "international_bitterness_units", "description", "style", "category")
_BREWERY_PAYLOAD = ("brewer", "address", "city", "state", "country", "coordinates", "website")


def _sat_load_sql(sat: str, key: str, payload: tuple) -> str:
    cols = ", ".join(payload)
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM s.{c}" for c in payload)
    all_null = " AND ".join(f"s.{c} IS NULL" for c in payload)
    return f"""
WITH staged AS (SELECT DISTINCT md5({key}) AS hash_key, {cols} FROM {_STAGED1}),
open AS (SELECT * FROM {sat} WHERE valid_to IS NULL),
new AS (
  SELECT s.* FROM staged s
  WHERE (NOT EXISTS (SELECT 1 FROM open o WHERE o.hash_key = s.hash_key) AND NOT ({all_null}))
     OR EXISTS (SELECT 1 FROM open o WHERE o.hash_key = s.hash_key AND ({differs}))),
ts AS (SELECT snapshot_at AS t FROM load_batches WHERE batch_id = 1)
SELECT hash_key, valid_from, valid_to, source, {cols} FROM {sat} WHERE valid_to IS NOT NULL
UNION ALL
SELECT o.hash_key, o.valid_from,
       CASE WHEN EXISTS (SELECT 1 FROM new n WHERE n.hash_key = o.hash_key)
              OR EXISTS (SELECT 1 FROM open p WHERE p.hash_key = o.hash_key AND p.valid_from > o.valid_from)
              OR NOT EXISTS (SELECT 1 FROM staged s WHERE s.hash_key = o.hash_key)
            THEN (SELECT t FROM ts) END,
       o.source, {', '.join('o.' + c for c in payload)}
FROM open o
UNION ALL
SELECT hash_key, (SELECT t FROM ts), CAST(NULL AS TIMESTAMP), 'beer_database', {cols} FROM new
"""


ORACLE_SQL.update({
    "stage_dedupe": DEDUPED_SQL,
    "stage_delete_where": f"SELECT * FROM ({DEDUPED_SQL}) WHERE NOT coalesce(alcohol_by_volume > 12.00, false)",
    "stage_insert_rows": f"""
SELECT * FROM {_STAGED1}
UNION ALL
SELECT 1, 'pilsner urquell', '99999', '88888', '99', '99', CAST(4.80 AS DECIMAL(4,2)), NULL, NULL,
       'very good and tasty beer.', 'european lager', 'czech lager', 'pilsner urquell brewery in pilsen',
       NULL, NULL, NULL, NULL, NULL, NULL
""",
    "conform_new_versions": f"""
SELECT DISTINCT md5(id) AS hash_key,
       CAST(strftime((SELECT snapshot_at FROM load_batches WHERE batch_id = 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
         AS valid_from,
       CAST(NULL AS TIMESTAMP) AS valid_to, 'beer_database' AS source, {', '.join(_BEER_PAYLOAD)}
FROM {_STAGED1}
""",
    "sat_beer_load": _sat_load_sql("sat_beer", "id", _BEER_PAYLOAD),
    "sat_brewery_load": _sat_load_sql("sat_brewery", "brewery_id", _BREWERY_PAYLOAD),
    "effectivity_load": f"""
WITH pairs AS (SELECT DISTINCT md5(brewery_id || ';' || id) AS hash_key FROM {_KEYS1}),
ts AS (SELECT snapshot_at AS t FROM load_batches WHERE batch_id = 1)
SELECT hash_key, valid_from,
       CASE WHEN valid_to IS NULL AND hash_key NOT IN (SELECT hash_key FROM pairs) THEN (SELECT t FROM ts)
            ELSE valid_to END AS valid_to, source
FROM satl_brewery_beer
UNION ALL
SELECT hash_key, (SELECT t FROM ts), CAST(NULL AS TIMESTAMP), 'beer_database' FROM pairs
WHERE hash_key NOT IN (SELECT hash_key FROM satl_brewery_beer WHERE valid_to IS NULL)
""",
})
ORACLE_SQL["stage_update_where"] = f"""
SELECT batch_id, CASE WHEN id = '99999' THEN 'starobrno' ELSE name END AS name,
       * EXCLUDE (batch_id, name)
FROM ({ORACLE_SQL['stage_insert_rows']})
"""
ORACLE_SQL["sat_beer_new_versions"] = (
    f"SELECT * FROM ({_sat_load_sql('sat_beer', 'id', _BEER_PAYLOAD)}) "
    "WHERE valid_to IS NULL AND valid_from = (SELECT snapshot_at FROM load_batches WHERE batch_id = 1)"
)

_TS1 = "(SELECT snapshot_at FROM load_batches WHERE batch_id = 1)"


def _post_load_tables() -> str:
    """CTEs naming the six tables as they stand after loading batch 1."""
    q = ORACLE_SQL
    return f"""
post_hub_beer AS (SELECT * FROM hub_beer UNION ALL {q['hub_beer_load']}),
post_hub_brewery AS (SELECT * FROM hub_brewery UNION ALL {q['hub_brewery_load']}),
post_link AS (SELECT * FROM link_brewery_beer UNION ALL {q['link_brewery_beer_load']}),
post_sat_beer AS ({q['sat_beer_load']}),
post_sat_brewery AS ({q['sat_brewery_load']}),
post_satl AS ({q['effectivity_load']})"""


ORACLE_SQL.update({
    "stage_batch": _STAGED1.strip("()"),
    "stage_all_batches": DEDUPED_SQL,
    "repair_hub_duplicates": """
SELECT hash_key, valid_from, source, id FROM (
  SELECT *, row_number() OVER (PARTITION BY hash_key ORDER BY valid_from, source, id) AS rn FROM hub_brewery)
WHERE rn = 1
""",
    "sat_close_superseded": f"""
WITH s AS (SELECT * FROM sat_beer UNION ALL {ORACLE_SQL['sat_beer_new_versions']})
SELECT hash_key, valid_from,
       CASE WHEN valid_to IS NULL AND EXISTS (
              SELECT 1 FROM s p WHERE p.hash_key = s.hash_key AND p.valid_to IS NULL AND p.valid_from > s.valid_from)
            THEN {_TS1} ELSE valid_to END AS valid_to,
       source, {', '.join(_BEER_PAYLOAD)}
FROM s
""",
    "vault_load_batch": f"""
WITH {_post_load_tables()}
SELECT CAST(1 AS BIGINT) AS batch_id,
  (SELECT count(*) FROM post_hub_beer) AS hub_beer_rows,
  (SELECT count(*) FROM post_hub_brewery) AS hub_brewery_rows,
  (SELECT count(*) FROM post_link) AS link_rows,
  (SELECT count(*) FROM post_satl) AS satl_rows,
  (SELECT count(*) FROM post_satl WHERE valid_to IS NULL) AS satl_open_rows,
  (SELECT count(*) FROM post_sat_beer) AS sat_beer_rows,
  (SELECT count(*) FROM post_sat_beer WHERE valid_to IS NULL) AS sat_beer_open_rows,
  (SELECT count(*) FROM post_sat_brewery) AS sat_brewery_rows,
  (SELECT count(*) FROM post_sat_brewery WHERE valid_to IS NULL) AS sat_brewery_open_rows
""",
    "reconcile_vault_with_snapshot": f"""
WITH {_post_load_tables()},
post_link_brewery_beer AS (FROM post_link), post_satl_brewery_beer AS (FROM post_satl),
vault AS (SELECT DISTINCT * FROM ({_view('valid_to IS NULL', names='post_{}')})),
snap AS (
  SELECT DISTINCT {_whole('brewery_id')} AS brewery_id, brewer, city, {_whole('id')} AS beer_id, name, style
  FROM {_STAGED1})
(SELECT 'vault_only' AS side, * FROM (SELECT * FROM vault EXCEPT SELECT * FROM snap))
UNION ALL
(SELECT 'snapshot_only', * FROM (SELECT * FROM snap EXCEPT SELECT * FROM vault))
""",
})

ORACLE_SQL["stream_quarantine"] = ORACLE_SQL["quarantine_bad_feed_rows"]
ORACLE_SQL["stream_hub_beer_append"] = f"""
SELECT md5(f.id) AS hash_key, min(b.snapshot_at) AS valid_from, 'beer_database' AS source,
       {_whole('f.id')} AS id
FROM beer_feed f JOIN load_batches b ON b.batch_id = f.batch_id
WHERE {_num('f.id')} AND {_num('f.brewery_id')}
  AND NOT EXISTS (SELECT 1 FROM hub_beer h WHERE h.hash_key = md5(f.id))
GROUP BY f.id
"""
ORACLE_SQL["stream_effectivity_open"] = f"""
SELECT md5(brewery_id || ';' || id) AS hash_key, min(snapshot_at) AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
       'beer_database' AS source
FROM beer_feed JOIN load_batches USING (batch_id)
WHERE {_num('id')} AND {_num('brewery_id')}
  AND md5(brewery_id || ';' || id) NOT IN (SELECT hash_key FROM satl_brewery_beer WHERE valid_to IS NULL)
GROUP BY brewery_id, id
"""
# Loads undone from the vault's last load on.
_SINCE = "TIMESTAMP '2023-10-02 00:00:00'"
ORACLE_SQL["vault_rollback_loads"] = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, hash_key, valid_from, {valid_to} AS valid_to,
       CASE WHEN valid_from >= {_SINCE} THEN 'removed' ELSE 'reopened' END AS action
FROM {table} WHERE valid_from >= {_SINCE} OR {valid_to} >= {_SINCE}"""
    for table, valid_to in (
        *((t, "CAST(NULL AS TIMESTAMP)") for t in ("hub_beer", "hub_brewery", "link_brewery_beer")),
        *((t, "valid_to") for t in ("sat_beer", "sat_brewery", "satl_brewery_beer")),
    )
)
# Of several open rows sharing the latest valid_from, the smallest row stays open.
ORACLE_SQL["close_duplicate_open_rows"] = f"""
WITH o AS (SELECT *, count(*) OVER (PARTITION BY hash_key) AS n, max(valid_from) OVER (PARTITION BY hash_key) AS m
           FROM sat_beer WHERE valid_to IS NULL),
keep AS (SELECT * EXCLUDE (rn) FROM (
           SELECT *, row_number() OVER (PARTITION BY hash_key ORDER BY source NULLS FIRST,
             {', '.join(c + ' NULLS FIRST' for c in _BEER_PAYLOAD)}) AS rn
           FROM o WHERE n > 1 AND valid_from = m) WHERE rn = 1)
SELECT hash_key, valid_from, valid_to, source, {', '.join(_BEER_PAYLOAD)} FROM sat_beer WHERE valid_to IS NOT NULL
UNION ALL
SELECT hash_key, valid_from, valid_to, source, {', '.join(_BEER_PAYLOAD)} FROM o WHERE n = 1
UNION ALL
SELECT hash_key, valid_from, m, source, {', '.join(_BEER_PAYLOAD)} FROM o WHERE n > 1 AND valid_from < m
UNION ALL
SELECT hash_key, valid_from, valid_to, source, {', '.join(_BEER_PAYLOAD)} FROM keep
"""
