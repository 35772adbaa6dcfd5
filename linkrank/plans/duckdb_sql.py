"""The jobs' results restated in DuckDB SQL, over views named after the tables.

Each constant computes exactly what the job of the same name in
:mod:`linkrank.plans.jobs` returns, with the same standard parameters, so a
DuckDB run over the same parquet tables is an independent check of the
Spark plan.  They are written for clarity, not speed: a test harness
registers ``dump_records``, ``link_lists``, ``edge_list``, ``rank_runs``,
``rank_checkpoints`` and ``revision_feed`` as views and compares results.

Iterated rankings unroll one CTE per round (built by :func:`rounds_sql`);
their doubles are summed in another order than Spark's, so they agree to
about 1e-12 rather than bit for bit.
"""

from __future__ import annotations

# Tokens: maximal runs of non-white-space; lines split at '\n'.
_PARSED = r"""
raw AS (SELECT DISTINCT dump_file, byte_offset, value FROM dump_records),
body AS (
  SELECT dump_file, byte_offset, value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS b FROM raw),
split AS (
  SELECT *, string_split(b, chr(10)) AS ls FROM body),
toks AS (
  SELECT *, regexp_extract_all(ls[1], '\S+') AS head, regexp_extract_all(ls[4], '\S+') AS lt FROM split),
typed AS (
  SELECT *,
    head[4] AS title,
    CASE WHEN regexp_full_match(head[3], '[+-]?[0-9]+') THEN TRY_CAST(head[3] AS BIGINT) END AS rev_id,
    head[3] AS rev_token,
    head[5] AS ts_text,
    CASE WHEN regexp_full_match(split_part(head[5], 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(split_part(head[5], 'T', 1) AS DATE) END AS rev_date,
    CASE WHEN len(lt) > 1 THEN lt[2:] ELSE []::VARCHAR[] END AS links
  FROM toks),
checked AS (
  SELECT *,
    CASE WHEN b = '' THEN NULL
         WHEN contains(b, chr(13) || chr(10) || chr(13) || chr(10)) THEN 'bad_framing'
         WHEN len(ls) < 4 THEN 'short_record'
         WHEN len(head) < 4 THEN 'short_header'
         WHEN rev_id IS NULL THEN 'bad_rev_id'
         WHEN coalesce(lt[1] <> 'MAIN', true) THEN 'missing_main'
    END AS reason0
  FROM typed),
revs_any AS (
  SELECT dump_file, byte_offset, title, rev_id, ts_text, rev_date, links
  FROM checked WHERE b <> '' AND reason0 IS NULL),
revs_dated AS (
  SELECT * FROM revs_any WHERE rev_date IS NOT NULL)
"""

_LATEST = """
latest AS (
  SELECT title, rev_id, ts_text, rev_date, links FROM (
    SELECT *, row_number() OVER (PARTITION BY title
      ORDER BY rev_id DESC, ts_text DESC NULLS LAST, links DESC) AS rn
    FROM revs_any) WHERE rn = 1),
mentions AS (
  SELECT title AS src, unnest(links) AS dst FROM latest),
edges AS (
  SELECT src, dst FROM mentions WHERE src <> dst),
pairs AS (
  SELECT DISTINCT src, dst FROM edges)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


PARSE_REVISIONS = _with(_PARSED) + "SELECT * FROM revs_dated"

REJECTED_RECORDS = _with(_PARSED) + """
SELECT dump_file, byte_offset, value,
       coalesce(reason0, CASE WHEN rev_date IS NULL THEN 'bad_date' END) AS reason
FROM checked
WHERE b <> '' AND (reason0 IS NOT NULL OR rev_date IS NULL)
"""

NORMALIZE_TIMESTAMPS = _with(_PARSED) + r"""
, ok AS (
  SELECT dump_file, byte_offset, ts_text,
    CASE WHEN regexp_full_match(ts_text,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-][0-9]{2}:[0-9]{2})')
         THEN TRY_CAST(replace(substr(ts_text, 1, 19), 'T', ' ') AS TIMESTAMP) END AS local_ts,
    CASE WHEN substr(ts_text, 20, 1) IN ('+', '-')
         THEN (CASE WHEN substr(ts_text, 20, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(ts_text, 21, 2) AS BIGINT) * 3600 + CAST(substr(ts_text, 24, 2) AS BIGINT) * 60)
         ELSE 0 END AS off_s
  FROM revs_any)
SELECT dump_file, byte_offset, ts_text,
       CAST(epoch_ms(local_ts) - off_s * 1000 AS BIGINT) AS epoch_ms,
       strftime(make_timestamp((epoch_ms(local_ts) - off_s * 1000) * 1000), '%Y-%m-%dT%H:%M:%SZ') AS ts_utc
FROM ok
"""

REVISIONS_BEFORE = _with(_PARSED) + "SELECT * FROM revs_dated WHERE rev_date < DATE '2008-01-01'"

LATEST_REVISIONS = _with(_PARSED, _LATEST) + "SELECT * FROM latest"

SNAPSHOT_AS_OF = _with(_PARSED) + """
SELECT title, rev_id, ts_text, rev_date, links FROM (
  SELECT *, row_number() OVER (PARTITION BY title
    ORDER BY rev_id DESC, ts_text DESC NULLS LAST, links DESC) AS rn
  FROM revs_dated WHERE rev_date < DATE '2008-01-01') WHERE rn = 1
"""

INGEST_DUMP = _with(_PARSED) + "SELECT * FROM revs_any"

INGEST_NEW_DUMP_FILES = INGEST_DUMP

INGEST_STATS = _with(_PARSED) + r"""
SELECT
  CAST(count(*) FILTER (WHERE b <> '' AND reason0 IS NULL) AS BIGINT) AS n_records,
  CAST(coalesce(sum(len(ls)) FILTER (WHERE b <> '' AND reason0 IS NULL), 0) AS BIGINT) AS n_lines,
  CAST(coalesce(sum(octet_length(encode(rev_token)) + 1
       + octet_length(encode(regexp_replace(ls[4], '^\s+|\s+$', '', 'g'))))
       FILTER (WHERE b <> '' AND reason0 IS NULL), 0) AS BIGINT) AS n_payload_bytes,
  CAST(count(*) FILTER (WHERE b <> '' AND reason0 IS NOT NULL) AS BIGINT) AS n_rejected,
  CAST(count(*) FILTER (WHERE b = '') AS BIGINT) AS n_blank
FROM checked
"""

DUPLICATE_RECORDS = _with(_PARSED) + """
SELECT b AS value, CAST(count(*) AS BIGINT) AS n_positions, CAST(count(DISTINCT dump_file) AS BIGINT) AS n_files
FROM body WHERE b <> '' GROUP BY b HAVING count(*) >= 2
"""

REV_ID_CONFLICTS = _with(_PARSED) + """
SELECT title, rev_id, CAST(count(DISTINCT (ts_text, links)) AS BIGINT) AS n_versions,
       CAST(count(*) AS BIGINT) AS n_positions
FROM revs_any GROUP BY title, rev_id HAVING count(DISTINCT (ts_text, links)) >= 2
"""

REVISION_COUNTS_PER_ARTICLE = _with(_PARSED) + """
SELECT title, CAST(count(DISTINCT rev_id) AS BIGINT) AS n_revisions,
       min(rev_date) AS first_rev_date, max(rev_date) AS last_rev_date, max(rev_id) AS max_rev_id
FROM revs_any GROUP BY title
"""

DAILY_EDIT_COUNTS = _with(_PARSED) + """
SELECT rev_date, CAST(count(*) AS BIGINT) AS n_revisions, CAST(count(DISTINCT title) AS BIGINT) AS n_titles
FROM (SELECT DISTINCT title, rev_id, rev_date FROM revs_dated) GROUP BY rev_date
"""

ARTICLE_CREATION_BY_MONTH = _with(_PARSED) + """
SELECT CAST(date_trunc('month', first_day) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_created
FROM (SELECT title, min(rev_date) AS first_day FROM revs_dated GROUP BY title) GROUP BY 1
"""

DUMP_TEXT_ROUND_TRIP = r"""
WITH raw AS (SELECT DISTINCT dump_file, byte_offset, value FROM dump_records),
pieces AS (SELECT dump_file, unnest(string_split(value, chr(10) || chr(10))) AS piece FROM raw)
SELECT dump_file, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS value
FROM pieces WHERE regexp_replace(piece, '^\s+|\s+$', '', 'g') <> ''
"""

_LINK_LINES = r"""
WITH parts AS (
  SELECT line_no, line, instr(line, chr(9)) > 0 AS has_tab,
         split_part(line, chr(9), 1) AS title,
         regexp_extract_all(substr(line, instr(line, chr(9)) + 1), '\S+') AS t
  FROM link_lists),
checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS rev_id,
    CASE WHEN len(t) > 2 THEN t[3:] ELSE []::VARCHAR[] END AS links
  FROM parts),
judged AS (
  SELECT *,
    CASE WHEN NOT has_tab THEN 'no_tab'
         WHEN title = '' THEN 'empty_title'
         WHEN rev_id IS NULL THEN 'bad_rev_id'
         WHEN coalesce(t[2] <> 'MAIN', true) THEN 'missing_main' END AS reason
  FROM checked)
"""

READ_LINK_LISTS = _LINK_LINES + "SELECT line_no, title, rev_id, links FROM judged WHERE reason IS NULL"

LINK_LIST_REJECTS = _LINK_LINES + "SELECT line_no, line, reason FROM judged WHERE reason IS NOT NULL"

_LINE = "title || chr(9) || CAST(rev_id AS VARCHAR) || ' MAIN' || CASE WHEN len(links) > 0 THEN ' ' || array_to_string(links, ' ') ELSE '' END"

EXPORT_LINK_LISTS = _with(_PARSED, _LATEST) + f"SELECT title, {_LINE} AS line FROM latest"

EXPORT_ALPHA_SHARDS = _with(_PARSED, _LATEST) + f"""
SELECT CAST(CASE WHEN regexp_full_match(lower(substr(title, 1, 1)), '[a-z]')
            THEN floor(8 * (ascii(lower(substr(title, 1, 1))) - 97) / 25) ELSE 9 END AS INTEGER) AS shard,
       title, {_LINE} AS line
FROM latest
"""

EXPLODE_LINKS = _with(_PARSED, _LATEST) + "SELECT src, dst FROM mentions"

OUT_DEGREES = _with(_PARSED, _LATEST) + """
SELECT title, CAST(len(list_filter(links, lambda x: x <> title)) AS BIGINT) AS out_degree FROM latest
"""

ADJACENCY_LISTS = _with(_PARSED, _LATEST) + """
SELECT src, list_sort(list(dst)) AS targets FROM pairs GROUP BY src
"""

_NODES = """
nodes AS (
  SELECT t.title,
         t.title IN (SELECT title FROM latest) AS is_article,
         t.title IN (SELECT src FROM pairs) AS has_out,
         t.title IN (SELECT dst FROM pairs) AS has_in
  FROM (SELECT title FROM latest UNION SELECT dst FROM pairs) t)
"""

BOUNDARY_PAGES = _with(_PARSED, _LATEST, _NODES) + """
SELECT title, CASE WHEN has_out THEN 'source' ELSE 'sink' END AS role
FROM nodes WHERE has_out <> has_in
"""

GRAPH_SUMMARY = _with(_PARSED, _LATEST, _NODES) + """
SELECT
  CAST((SELECT count(*) FROM latest) AS BIGINT) AS n_articles,
  CAST(count(*) AS BIGINT) AS n_nodes,
  CAST((SELECT count(*) FROM pairs) AS BIGINT) AS n_edges,
  CAST((SELECT count(*) FROM edges) AS BIGINT) AS n_mentions,
  CAST(count(*) FILTER (WHERE has_in AND NOT is_article) AS BIGINT) AS n_red_links,
  CAST(count(*) FILTER (WHERE has_out AND NOT has_in) AS BIGINT) AS n_sources,
  CAST(count(*) FILTER (WHERE has_in AND NOT has_out) AS BIGINT) AS n_sinks,
  CAST(count(*) FILTER (WHERE is_article AND NOT has_in AND NOT has_out) AS BIGINT) AS n_isolated
FROM nodes
"""

LINK_STATS = _with(_PARSED, _LATEST) + """
SELECT CAST(count(*) AS BIGINT) AS n_articles,
       CAST(count(*) FILTER (WHERE len(links) > 0) AS BIGINT) AS n_with_links,
       CAST(count(*) FILTER (WHERE len(links) = 0) AS BIGINT) AS n_without_links,
       CAST(coalesce(sum(len(list_filter(links, lambda x: x <> title))), 0) AS BIGINT) AS n_links,
       CAST(coalesce(sum(len(list_filter(links, lambda x: x = title))), 0) AS BIGINT) AS n_self_links
FROM latest
"""

_IN_DEGREES = """
indeg AS (
  SELECT dst AS title, CAST(count(DISTINCT src) AS BIGINT) AS n_sources, CAST(count(*) AS BIGINT) AS n_mentions,
         dst IN (SELECT title FROM latest) AS is_article
  FROM edges GROUP BY dst)
"""

RED_LINKS = _with(_PARSED, _LATEST, _IN_DEGREES) + "SELECT title, n_sources, n_mentions FROM indeg WHERE NOT is_article"

IN_DEGREE_COUNTS = _with(_PARSED, _LATEST, _IN_DEGREES) + "SELECT * FROM indeg"

DANGLING_ARTICLES = _with(_PARSED, _LATEST) + """
SELECT title, rev_id, CAST(len(links) AS BIGINT) AS n_self_links
FROM latest WHERE len(list_filter(links, lambda x: x <> title)) = 0
"""

RECIPROCAL_LINKS = _with(_PARSED, _LATEST) + """
SELECT p.src AS title_a, p.dst AS title_b
FROM pairs p JOIN pairs q ON p.src = q.dst AND p.dst = q.src WHERE p.src < p.dst
"""

OUT_DEGREE_HISTOGRAM = _with(_PARSED, _LATEST) + """
SELECT out_degree, CAST(count(*) AS BIGINT) AS n_articles FROM (
  SELECT CAST(len(list_distinct(list_filter(links, lambda x: x <> title))) AS BIGINT) AS out_degree FROM latest)
GROUP BY out_degree
"""

IN_DEGREE_HISTOGRAM = _with(_PARSED, _LATEST, _IN_DEGREES) + """
SELECT n_sources AS in_degree, CAST(count(*) AS BIGINT) AS n_titles FROM indeg GROUP BY n_sources
"""

TOP_LINKERS = _with(_PARSED, _LATEST) + """
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, title) AS BIGINT) AS pos, title, out_degree FROM (
  SELECT title, CAST(len(list_distinct(list_filter(links, lambda x: x <> title))) AS BIGINT) AS out_degree FROM latest)
ORDER BY out_degree DESC, title LIMIT 20
"""

LINK_DIFF_BETWEEN_DATES = _with(_PARSED) + """
, snaps AS (
  SELECT c.cutoff, r.title, r.links, row_number() OVER (PARTITION BY c.cutoff, r.title
      ORDER BY r.rev_id DESC, r.ts_text DESC NULLS LAST, r.links DESC) AS rn
  FROM revs_dated r JOIN (VALUES (DATE '2007-01-01'), (DATE '2008-01-01')) c(cutoff) ON r.rev_date < c.cutoff),
e AS (
  SELECT DISTINCT cutoff, src, dst FROM (
    SELECT cutoff, title AS src, unnest(links) AS dst FROM snaps WHERE rn = 1) WHERE src <> dst)
SELECT src, dst, CASE WHEN max(cutoff) = DATE '2008-01-01' THEN 'added' ELSE 'removed' END AS change
FROM e GROUP BY src, dst HAVING count(*) = 1
"""

_CLEAN_EDGES = "SELECT src, dst FROM edge_list WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst"

CLEAN_EDGE_LIST = f"SELECT DISTINCT src, dst FROM ({_CLEAN_EDGES})"

INITIAL_RANKS = f"SELECT DISTINCT src AS title, 1.0::DOUBLE AS rank FROM ({_CLEAN_EDGES})"

IN_LINKS = f"""
WITH e AS ({_CLEAN_EDGES})
SELECT dst, src, CAST(count(*) OVER (PARTITION BY src) AS BIGINT) AS out_degree FROM e
"""

_SAVED_RUN = """
pick AS (SELECT run_id, last_complete FROM rank_runs WHERE last_complete IS NOT NULL ORDER BY run_id LIMIT 1),
state AS (
  SELECT DISTINCT c.title, c.rank FROM rank_checkpoints c JOIN pick p
  ON c.run_id = p.run_id AND c.iteration = p.last_complete)
"""

ORDER_RANKS = _with(_SAVED_RUN) + """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, title) AS BIGINT) AS pos, title, rank FROM state
"""

CHECKPOINT_VALIDATION = """
WITH per_row AS (
  SELECT run_id, iteration, title, rank, count(*) AS copies FROM rank_checkpoints GROUP BY ALL),
j AS (SELECT r.run_id, r.last_complete, p.iteration, p.copies
      FROM rank_runs r LEFT JOIN per_row p ON p.run_id = r.run_id)
SELECT run_id, last_complete,
  CAST(count(*) FILTER (WHERE iteration = last_complete) AS BIGINT) AS n_rows,
  CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS n_repeated,
  CAST(count(*) FILTER (WHERE iteration IS NOT NULL AND (last_complete IS NULL OR iteration > last_complete)) AS BIGINT)
    AS n_partial,
  count(*) FILTER (WHERE iteration = last_complete) > 0 AS usable
FROM j GROUP BY run_id, last_complete
"""

_FEED_DAY = """CASE WHEN regexp_full_match(split_part(ts_text, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(split_part(ts_text, 'T', 1) AS DATE) END"""

APPEND_FEED_REVISIONS = f"""
SELECT feed_seq, title, rev_id, ts_text, {_FEED_DAY} AS rev_date, links, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY title, rev_id ORDER BY feed_seq) AS rn FROM revision_feed)
WHERE rn = 1
"""

UPSERT_FEED_INTO_SNAPSHOT = _with(_PARSED) + f"""
, cand AS (
  SELECT title, rev_id, ts_text, rev_date, links, 'dump' AS source FROM revs_any
  UNION ALL
  SELECT title, rev_id, ts_text, {_FEED_DAY}, links, 'feed' FROM revision_feed WHERE links IS NOT NULL)
SELECT title, rev_id, ts_text, rev_date, links, source FROM (
  SELECT *, row_number() OVER (PARTITION BY title
    ORDER BY rev_id DESC, ts_text DESC NULLS LAST, links DESC, source DESC) AS rn FROM cand)
WHERE rn = 1
"""

LATE_FEED_REVISIONS = r"""
WITH first AS (
  SELECT title, rev_id, arg_min(ts_text, received_at) AS ts_text, min(received_at) AS received_at
  FROM revision_feed GROUP BY title, rev_id),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-][0-9]{2}:[0-9]{2})')
         THEN epoch_ms(TRY_CAST(replace(substr(ts_text, 1, 19), 'T', ' ') AS TIMESTAMP))
              - 1000 * CASE WHEN substr(ts_text, 20, 1) IN ('+', '-')
                  THEN (CASE WHEN substr(ts_text, 20, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr(ts_text, 21, 2) AS BIGINT) * 3600 + CAST(substr(ts_text, 24, 2) AS BIGINT) * 60)
                  ELSE 0 END END AS ms
  FROM first)
SELECT title, rev_id, strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%SZ') AS ts_utc, received_at,
       CAST(floor((epoch_us(received_at) - ms * 1000) / 1000000) AS BIGINT) AS lag_seconds
FROM t WHERE ms IS NOT NULL AND epoch_us(received_at) - ms * 1000 > 86400000000
"""


def rounds_sql(
    edges: str, n: int, hold: bool, damping: str = "0.85e0", offset: str = "0.15e0", prefix: str = ""
) -> str:
    """CTEs <prefix>g and <prefix>r0..rn of the damped recurrence over an edge query.

    ``edges`` yields one row per distinct (src, dst) with its weight; the
    degree of a source is the sum of its weights.
    """
    g = f"{prefix}g"
    parts = [
        f"{g} AS (SELECT src, dst, weight, sum(weight) OVER (PARTITION BY src) AS deg FROM ({edges}))",
        f"{prefix}r0 AS (SELECT DISTINCT src AS title, 1.0e0 AS rank FROM {g})",
    ]
    carried, join = ("coalesce(r.rank, 1.0e0)", "LEFT JOIN") if hold else ("r.rank", "JOIN")
    for k in range(1, n + 1):
        parts.append(
            f"{prefix}r{k} AS (SELECT {g}.dst AS title, {offset} + {damping} * sum({carried} * {g}.weight / {g}.deg)"
            f" AS rank FROM {g} {join} {prefix}r{k - 1} r ON {g}.src = r.title GROUP BY {g}.dst)"
        )
    return ",\n".join(parts)


def _snapshot_before(name: str, cutoff: str) -> str:
    return f"""
{name} AS (
  SELECT title, links FROM (
    SELECT *, row_number() OVER (PARTITION BY title
      ORDER BY rev_id DESC, ts_text DESC NULLS LAST, links DESC) AS rn
    FROM revs_dated WHERE rev_date < DATE '{cutoff}') WHERE rn = 1)
"""


def _simple_edges(snap: str) -> str:
    return f"SELECT DISTINCT src, dst, 1 AS weight FROM (SELECT title AS src, unnest(links) AS dst FROM {snap}) WHERE src <> dst"


def _weighted_edges(snap: str) -> str:
    return (
        f"SELECT src, dst, count(*) AS weight FROM (SELECT title AS src, unnest(links) AS dst FROM {snap}) "
        "WHERE src <> dst GROUP BY src, dst"
    )


def _as_of_ctes(cutoff: str, n: int, prefix: str) -> list[str]:
    snap = f"{prefix}snap"
    return [_snapshot_before(snap, cutoff), rounds_sql(_simple_edges(snap), n, hold=False, prefix=prefix)]


RANK_AS_OF = _with(_PARSED, *_as_of_ctes("2008-01-01", 10, "a_")) + "SELECT title, rank FROM a_r10"

RANK_LATEST = _with(_PARSED, _LATEST, rounds_sql(_weighted_edges("latest"), 10, hold=True)) + "SELECT title, rank FROM r10"

_MONTHS = [f"{y}-{m:02d}-01" for y, m in [(2007, i) for i in range(1, 13)] + [(2008, 1)]]

RANKS_AT_MONTHLY_CUTOFFS = _with(_PARSED, *[c for i, d in enumerate(_MONTHS) for c in _as_of_ctes(d, 10, f"m{i}_")]) + (
    "\nUNION ALL\n".join(f"SELECT DATE '{d}' AS cutoff, title, rank FROM m{i}_r10" for i, d in enumerate(_MONTHS))
)

RANK_CHANGE_BETWEEN_DATES = _with(_PARSED, *_as_of_ctes("2007-01-01", 10, "a_"), *_as_of_ctes("2008-01-01", 10, "b_")) + """
SELECT coalesce(a.title, b.title) AS title, a.rank AS rank_a, b.rank AS rank_b, b.rank - a.rank AS delta
FROM a_r10 a FULL OUTER JOIN b_r10 b ON a.title = b.title
"""

TOP_K_PAGES = _with(_PARSED, *_as_of_ctes("2008-01-01", 10, "a_")) + """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, title) AS BIGINT) AS pos, title, rank
FROM a_r10 ORDER BY rank DESC, title LIMIT 100
"""

POLICY_COMPARISON = _with(
    _PARSED,
    _LATEST,
    rounds_sql(_simple_edges("latest"), 10, hold=False, prefix="d_"),
    rounds_sql(_weighted_edges("latest"), 10, hold=True, prefix="h_"),
) + """
SELECT coalesce(d.title, h.title) AS title, d.rank AS rank_drop, h.rank AS rank_hold, h.rank - d.rank AS diff
FROM d_r10 d FULL OUTER JOIN h_r10 h ON d.title = h.title
"""

RANK_FROM_LINK_LISTS = _LINK_LINES + ", best AS (SELECT title, links FROM (" + """
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY rev_id DESC, line_no DESC) AS rn
  FROM judged WHERE reason IS NULL) WHERE rn = 1),
""" + rounds_sql(_weighted_edges("best"), 10, hold=True) + "\nSELECT title, rank FROM r10"

RANK_WITH_FEED = UPSERT_FEED_INTO_SNAPSHOT.replace(
    "SELECT title, rev_id, ts_text, rev_date, links, source FROM (", ", merged AS (SELECT title, links FROM (", 1
).rstrip().removesuffix("WHERE rn = 1") + "WHERE rn = 1),\n" + rounds_sql(
    _weighted_edges("merged"), 10, hold=True
) + "\nSELECT title, rank FROM r10"

_EDGE_BAG = f"SELECT src, dst, count(*) AS weight FROM ({_CLEAN_EDGES}) GROUP BY src, dst"
_EDGE_SET = f"SELECT DISTINCT src, dst, 1 AS weight FROM ({_CLEAN_EDGES})"

RANK_HISTORY = _with(rounds_sql(_EDGE_SET, 10, hold=False)) + "\nUNION ALL\n".join(
    f"SELECT CAST({k} AS INTEGER) AS iteration, title, rank FROM r{k}" for k in range(1, 11)
)

ITERATION_STATS = _with(rounds_sql(_EDGE_BAG, 10, hold=True)) + "\nUNION ALL\n".join(
    f"SELECT CAST({k} AS INTEGER) AS iteration, CAST(count(*) AS BIGINT) AS n_ranked, "
    "CAST(coalesce((SELECT sum(weight) FROM g), 0) AS BIGINT) AS n_contributions, "
    f"CAST(count(*) FILTER (WHERE title NOT IN (SELECT src FROM g)) AS BIGINT) AS n_sinks FROM r{k}"
    for k in range(1, 11)
)

RANK_MASS_BY_ROUND = _with(rounds_sql(_EDGE_SET, 10, hold=False)) + "\nUNION ALL\n".join(
    f"SELECT CAST({k} AS INTEGER) AS iteration, CAST(count(*) AS BIGINT) AS n_ranked, sum(rank) AS total_rank, "
    f"max(rank) AS max_rank FROM r{k} HAVING count(*) > 0"
    for k in range(0, 11)
)

_RUN_GRAPH = """
pick AS (SELECT * FROM rank_runs WHERE last_complete IS NOT NULL ORDER BY run_id LIMIT 1),
cand AS (
  SELECT r.* FROM revs_any r, pick p
  WHERE p.cutoff IS NULL OR (r.rev_date IS NOT NULL AND r.rev_date < p.cutoff)),
rsnap AS (
  SELECT title, links FROM (
    SELECT *, row_number() OVER (PARTITION BY title
      ORDER BY rev_id DESC, ts_text DESC NULLS LAST, links DESC) AS rn FROM cand) WHERE rn = 1),
rment AS (SELECT src, dst FROM (SELECT title AS src, unnest(links) AS dst FROM rsnap) WHERE src <> dst),
redges AS (
  SELECT src, dst FROM rment WHERE NOT (SELECT distinct_links FROM pick)
  UNION ALL
  SELECT DISTINCT src, dst FROM rment WHERE (SELECT distinct_links FROM pick)),
il AS (SELECT dst, src, count(*) OVER (PARTITION BY src) AS deg FROM redges),
state AS (
  SELECT DISTINCT c.title, c.rank FROM rank_checkpoints c JOIN pick p
  ON c.run_id = p.run_id AND c.iteration = p.last_complete)
"""

CONTRIBUTIONS_DROP = _with(_PARSED, _RUN_GRAPH) + """
SELECT il.src, il.dst, s.rank / il.deg AS contrib FROM il JOIN state s ON il.src = s.title
"""

CONTRIBUTIONS_HOLD = _with(_PARSED, _RUN_GRAPH) + """
SELECT il.src, il.dst, coalesce(s.rank, 1.0e0) / il.deg AS contrib FROM il LEFT JOIN state s ON il.src = s.title
"""

DAMPED_RANKS = _with(_PARSED, _RUN_GRAPH) + """
, c AS (
  SELECT il.dst, CASE WHEN s.rank IS NOT NULL THEN s.rank / il.deg
                      WHEN (SELECT unranked FROM pick) = 'hold' THEN 1.0e0 / il.deg END AS contrib
  FROM il LEFT JOIN state s ON il.src = s.title)
SELECT dst AS title, (SELECT "offset" FROM pick) + (SELECT damping FROM pick) * sum(contrib) AS rank
FROM c GROUP BY dst HAVING sum(contrib) IS NOT NULL
"""

TOP_PAGES_PER_SHARD = _with(_PARSED, _LATEST, rounds_sql(_weighted_edges("latest"), 10, hold=True)) + """
, sharded AS (
  SELECT CAST(CASE WHEN regexp_full_match(lower(substr(title, 1, 1)), '[a-z]')
              THEN floor(8 * (ascii(lower(substr(title, 1, 1))) - 97) / 25) ELSE 9 END AS INTEGER) AS shard,
         title, rank FROM r10)
SELECT shard, pos, title, rank FROM (
  SELECT shard, CAST(row_number() OVER (PARTITION BY shard ORDER BY rank DESC, title) AS BIGINT) AS pos, title, rank
  FROM sharded) WHERE pos <= 10
"""

# Exact figures that the estimating reports are checked against.
EXACT_DISTINCT_TARGETS = _with(_PARSED) + """
SELECT CAST(date_trunc('month', rev_date) AS DATE) AS month, CAST(count(DISTINCT dst) AS BIGINT) AS n_targets
FROM (SELECT rev_date, unnest(CASE WHEN len(links) = 0 THEN [NULL::VARCHAR] ELSE links END) AS dst FROM revs_dated)
GROUP BY 1
"""

EXACT_MENTIONS = _with(_PARSED) + """
SELECT dst AS title, CAST(count(*) AS BIGINT) AS n_mentions FROM (SELECT unnest(links) AS dst FROM revs_any) GROUP BY dst
"""


RELATED_PAGES = _with(_PARSED, _LATEST) + """
, linked AS (SELECT src, dst FROM pairs WHERE dst IN (SELECT title FROM latest)),
sizes AS (SELECT dst, count(*) AS n FROM linked GROUP BY dst),
shared AS (
  SELECT a.dst AS title, b.dst AS related, count(*) AS n_shared
  FROM linked a JOIN linked b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2 HAVING count(*) >= 2),
scored AS (
  SELECT s.title, s.related, s.n_shared, s.n_shared / (x.n + y.n - s.n_shared) AS score
  FROM shared s JOIN sizes x ON x.dst = s.title JOIN sizes y ON y.dst = s.related)
SELECT title, pos, related, n_shared, score FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY score DESC, related) AS pos FROM scored) WHERE pos <= 10
"""

REVERTED_EDITS = _with(_PARSED) + """
, one AS (
  SELECT title, rev_id, links, row_number() OVER (PARTITION BY title ORDER BY rev_id) AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY title, rev_id ORDER BY ts_text DESC NULLS LAST, links DESC) AS rn
    FROM revs_any) WHERE rn = 1),
steps AS (
  SELECT *, lag(links) OVER (PARTITION BY title ORDER BY p) AS before,
         max(p) OVER (PARTITION BY title, links ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS same
  FROM one)
SELECT s.title, s.rev_id, r.rev_id AS restored_rev_id, s.p - r.p - 1 AS n_undone, len(s.links) AS n_links
FROM steps s JOIN one r ON r.title = s.title AND r.p = s.same
WHERE s.p > 1 AND s.links <> s.before
"""

# Replays every day: the links in force on a day are those of the latest revision before it.
LINKS_IN_PERIODS = _with(_PARSED) + """
, days AS (
  SELECT title, rev_date, arg_max(links, (rev_id, coalesce(ts_text, ''), links)) AS links, max(rev_id) AS rev_id
  FROM revs_dated GROUP BY title, rev_date),
newest AS (
  SELECT title, rev_date, links, rev_id,
         max(rev_id) OVER (PARTITION BY title ORDER BY rev_date) AS top,
         lead(rev_date) OVER (PARTITION BY title ORDER BY rev_date) AS until
  FROM days),
state AS (
  SELECT n.title, n.rev_date + 1 AS a, coalesce(n.until, DATE '2100-01-01') AS b, unnest(list_distinct(d.links)) AS dst
  FROM newest n JOIN days d ON d.title = n.title AND d.rev_id = n.top AND d.rev_date <= n.rev_date),
years AS (SELECT CAST(y AS VARCHAR) AS period, make_date(y, 1, 1) AS p, make_date(y, 12, 31) AS q FROM range(2002, 2008) t(y))
SELECT period, title AS src, dst, CAST(sum(least(b, q) - greatest(a, p) + 1) AS BIGINT) AS n_days
FROM state JOIN years ON a <= q AND b >= p
WHERE title <> dst AND least(b, q) >= greatest(a, p) GROUP BY ALL
"""

LINK_CIRCLES = _with(_PARSED, _LATEST).replace("WITH ", "WITH RECURSIVE ", 1) + """
, linked AS (SELECT src, dst FROM pairs WHERE dst IN (SELECT title FROM latest)),
reach AS (
  SELECT title AS a, title AS b FROM latest UNION SELECT r.a, l.dst FROM reach r JOIN linked l ON l.src = r.b),
circles AS (
  SELECT x.a AS title, min(x.b) AS circle, count(*) AS n_articles
  FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a GROUP BY x.a),
core AS (SELECT circle AS c FROM circles ORDER BY n_articles DESC, circle LIMIT 1)
SELECT title, circle, n_articles,
  CASE WHEN circle = c THEN 'core' WHEN EXISTS (SELECT 1 FROM reach WHERE a = title AND b = c) THEN 'in'
       WHEN EXISTS (SELECT 1 FROM reach WHERE a = c AND b = title) THEN 'out' ELSE 'other' END AS region
FROM circles, core
"""

UPDATE_RANKS_WITH_FEED = RANK_WITH_FEED
