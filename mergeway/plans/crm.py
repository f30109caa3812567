"""CRM pipelines: contacts, deals, tickets, feedback and their contact links.

Records land as JSON lines (one row per record and landing); properties
are a string map. Association pages link deals, tickets and feedback to
contacts by association type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeway.functions.times import instant_of_iso, to_local_time
from mergeway.functions.values import first_association, non_empty, to_long_or_null
from mergeway.operators.dedup import latest_per_key
from mergeway.operators.links import attach_association, association_links
from mergeway.operators.merge import merge_selective, merge_upsert
from mergeway.operators.reshape import unpack_properties
from mergeway.plans.common import Job, ntz
from mergeway.sinks.jsonl import write_jsonl_by_path
from mergeway.sinks.tables import stage_run
from mergeway.sources.pages import unwrap_pages

CONTACT_LINK_PREFIX = "https://crm.example.com/contacts/1234567/contact/"

# Property key -> curated column, per object type.
CONTACT_PROPERTIES = {
    "firstname": "full_name", "email": "email", "phone": "phone", "d_o_b": "date_of_birth",
    "truongdaihoc": "school", "chuyen_nganh_hoc": "major", "loai_hinh_cong_ty": "company_type",
    "vi_tri_cong_tac": "position", "cap_bac": "level", "chuong_trinh_hoc": "study_area",
    "b_n_thu_c_truong_nao": "area", "lifecyclestage": "lifecycle_stage",
}
DEAL_PROPERTIES = {
    "dealname": "deal_name", "amount": "amount", "m_phi_u_thu": "contract_code",
    "ngay_bat_dau_hop_dong": "start_date", "ngay_ket_thuc_hop_dong": "end_date",
    "lop_dang_ky_cloned_": "main_registration_class", "lop_dang_ky_tang_kem": "free_registration_class",
}
TICKET_PROPERTIES = {
    "hs_ticket_id": "ticket_id", "hs_pipeline": "pipeline", "hs_ticket_category": "category",
    "createdate": "create_date", "closed_date": "close_date", "hs_ticket_priority": "priority",
    "source_type": "source_type", "hubspot_owner_id": "ticket_owner", "hs_pipeline_stage": "ticket_status",
    "phan_loai_phan_hoi": "problem_category", "loai_van_de_hoc_vien": "student_problem",
    "time_to_close": "time_to_close", "subject": "ticket_name",
}
FEEDBACK_ANSWERS = [
    "danh_gia_quy_trinh_sap_xep", "danh_gia_chung", "thiet_ke_chuong_trinh", "danh_gia_giang_vien", "diem_an_tuong",
]
FEEDBACK_PROPERTIES = {f"dau_khoa___{a}": a for a in FEEDBACK_ANSWERS}

# Association type of the contact link, per object type.
CONTACT_ASSOCIATION_TYPE = {"deals": 3, "tickets": 16, "feedback_submissions": 98}

CONTACT_COLUMNS = ["id", "hubspot_link", *CONTACT_PROPERTIES.values(), "created_datetime", "updated_datetime", "ingested_at"]
DEAL_COLUMNS = ["id", *DEAL_PROPERTIES.values(), "contact_id", "created_datetime", "updated_datetime"]
TICKET_COLUMNS = ["id", *TICKET_PROPERTIES.values(), "contact_id", "created_datetime", "updated_datetime"]
FEEDBACK_COLUMNS = ["id", *FEEDBACK_ANSWERS, "contact_id", "created_datetime", "updated_datetime"]

LATEST_LANDING = [("ingested_at", "desc"), ("landed_path", "desc"), ("line_no", "desc")]


def records_of(raw: DataFrame, object_type: str) -> DataFrame:
    return raw.where(F.col("object_type") == object_type)


def prop(name: str) -> Column:
    return F.try_element_at(F.col("properties"), F.lit(name))


def modified_in_local_day(modified_prop: str, day: str, tz: str = "Asia/Ho_Chi_Minh") -> Column:
    """The property, read as a UTC instant, lies in local ``day`` (inclusive)."""
    local = to_local_time(prop(modified_prop), tz)
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    return (local >= start) & (local < F.timestamp_add("DAY", F.lit(1), start))


def has_email_or_phone() -> Column:
    return non_empty(prop("email")) | non_empty(prop("phone"))


def shape_contacts(rows: DataFrame, clock: Column) -> DataFrame:
    latest = latest_per_key(rows, ["id"], LATEST_LANDING)
    out = unpack_properties(latest, "properties", CONTACT_PROPERTIES).withColumns({
        "hubspot_link": F.concat(F.lit(CONTACT_LINK_PREFIX), F.col("id")),
        "created_datetime": to_local_time("createdAt"),
        "updated_datetime": to_local_time(prop("lastmodifieddate")),
        "ingested_at": clock,
    })
    return out.select(*CONTACT_COLUMNS)


def contact_candidates(raw: DataFrame) -> DataFrame:
    return records_of(raw, "contacts").where(~F.col("archived") & has_email_or_phone())


def crm_contacts_sync(
    spark: SparkSession, landing_root: str, day: str = "2024-06-02", clock: str = "2024-06-03 07:00:00",
    run_id: str = "crm_contacts__2024-06-03T07:00:00",
) -> DataFrame:
    """Daily load of contacts modified in one local day that have an email or a phone.

    The batch is staged under the run id with a one-day expiry, then merged.
    """
    job = Job.start(spark, landing_root, "crm_contacts_sync")
    rows = contact_candidates(job.table("crm_records")).where(modified_in_local_day("lastmodifieddate", day))
    batch = shape_contacts(rows, ntz(clock))
    staged = stage_run(job.store, "crm_contacts", batch, run_id, now=dt.datetime.fromisoformat(clock))
    if staged is None:
        return job.store.read("crm_contacts") or batch
    merged = merge_upsert(job.store.read("crm_contacts"), staged.drop("run_id", "expires_at"), ["id"], on_duplicate=None)
    merged = job.store.write("crm_contacts", merged)
    job.store.discard("crm_contacts__staging")
    return merged


def crm_contacts_full_load(spark: SparkSession, landing_root: str, clock: str = "2025-01-01 07:00:00") -> DataFrame:
    """Full reload of every contact with an email or a phone (no window, no cap)."""
    job = Job.start(spark, landing_root, "crm_contacts_full_load")
    batch = shape_contacts(contact_candidates(job.table("crm_records")), ntz(clock))
    return job.store.write("crm_contacts", merge_upsert(None, batch, ["id"], on_duplicate=None))


def newest_contacts(spark: SparkSession, landing_root: str, n: int = 10000) -> DataFrame:
    """The ``n`` newest contacts by creation time: the capped contact scan.

    Planned as a bounded top-k (``TakeOrderedAndProject``); the rank is
    numbered over those ``n`` rows only.
    """
    job = Job.start(spark, landing_root, "newest_contacts")
    rows = contact_candidates(job.table("crm_records"))
    latest = latest_per_key(rows.select("id", "properties", "ingested_at"), ["id"], [("ingested_at", "desc")])
    created = instant_of_iso(F.nullif(prop("createdate"), F.lit("")))
    top = latest.select("id", created.alias("_created"), to_local_time(prop("createdate")).alias("created_datetime"))
    top = top.orderBy(F.col("_created").desc_nulls_last(), F.col("id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("_created").desc_nulls_last(), F.col("id").asc()))
    return top.select("id", "created_datetime", rank.cast("int").alias("rank"))


# Association pages -----------------------------------------------------------

ARRIVAL = ["fetched_at", "fetch_id", "pos"]


def association_results(pages: DataFrame, object_types: list[str]) -> DataFrame:
    """One row per link of the association pages of ``object_types``."""
    entities = [f"associations_{t}" for t in object_types]
    results = unwrap_pages(pages, entities, flagged=False).select(
        F.regexp_replace("entity", "^associations_", "").alias("object_type"),
        *ARRIVAL,
        F.try_variant_get("rec", "$.from.id", "string").alias("from_id"),
        F.try_variant_get("rec", "$.to", "array<variant>").alias("to"),
    )
    return association_links(results, ["object_type", *ARRIVAL])


def contact_links(pages: DataFrame, object_type: str) -> DataFrame:
    """Per object id: the contact of the last link with the expected type."""
    links = association_results(pages, [object_type])
    return attach_association(links, CONTACT_ASSOCIATION_TYPE[object_type], ARRIVAL)


def crm_association_links(spark: SparkSession, landing_root: str) -> DataFrame:
    """Contact resolved for every object of the landed association pages."""
    job = Job.start(spark, landing_root, "crm_association_links")
    links = association_results(job.table("api_pages"), list(CONTACT_ASSOCIATION_TYPE))
    expected = F.create_map(*[x for t, i in CONTACT_ASSOCIATION_TYPE.items() for x in (F.lit(t), F.lit(i))])
    wanted = F.coalesce(F.array_contains("type_ids", expected[F.col("object_type")]), F.lit(False))
    arrival = F.struct(*[F.col(c) for c in ARRIVAL], F.col("link_pos"))
    return links.groupBy("object_type", "from_id").agg(
        F.count("link_pos").alias("link_count"),
        F.max_by(F.col("to_id"), F.when(wanted & F.col("to_id").isNotNull(), arrival)).alias("contact_id"),
    )


# Deals, tickets, feedback ---------------------------------------------------------

def _with_times(df: DataFrame, modified_prop: str) -> DataFrame:
    return df.withColumns({
        "created_datetime": to_local_time("createdAt"),
        "updated_datetime": to_local_time(prop(modified_prop)),
    })


def shape_linked(rows: DataFrame, properties: dict, links: DataFrame | None, columns: list[str]) -> DataFrame:
    latest = latest_per_key(rows, ["id"], LATEST_LANDING)
    out = _with_times(unpack_properties(latest, "properties", properties), "hs_lastmodifieddate")
    if links is not None:
        out = out.join(links.select(F.col("from_id").alias("id"), "contact_id"), "id", "left")
    else:
        out = out.withColumn("contact_id", first_association(F.col("associations.contacts.results")))
    return out


def load_insert_created(job: Job, table: str, batch: DataFrame) -> DataFrame:
    """Merge where ``created_datetime`` is written on insert only."""
    updates = [c for c in batch.columns if c not in ("id", "created_datetime")]
    merged = merge_selective(job.store.read(table), batch, ["id"], update_cols=updates, on_duplicate=None)
    return job.store.write(table, merged)


def crm_deals_sync(spark: SparkSession, landing_root: str, day: str = "2024-06-02") -> DataFrame:
    """Deals modified in one local day with their linked contact.

    Selected records are landed as JSON lines under their date and hour
    path before the load; ``created_datetime`` is set on insert only and
    ``end_date`` is merged like every other field.
    """
    job = Job.start(spark, landing_root, "crm_deals_sync")
    rows = records_of(job.table("crm_records"), "deals").where(modified_in_local_day("hs_lastmodifieddate", day))
    write_jsonl_by_path(rows, f"{job.store.root}/landing", "landed_path", "object_type").count()
    batch = shape_linked(rows, DEAL_PROPERTIES, contact_links(job.table("api_pages"), "deals"), DEAL_COLUMNS)
    return load_insert_created(job, "crm_deals", batch.select(*DEAL_COLUMNS))


def crm_deals_full_load(spark: SparkSession, landing_root: str) -> DataFrame:
    """All deals, with the contact of the first association embedded in each record."""
    job = Job.start(spark, landing_root, "crm_deals_full_load")
    batch = shape_linked(records_of(job.table("crm_records"), "deals"), DEAL_PROPERTIES, None, DEAL_COLUMNS)
    return job.store.write("crm_deals", merge_upsert(None, batch.select(*DEAL_COLUMNS), ["id"], on_duplicate=None))


def crm_tickets_sync(spark: SparkSession, landing_root: str) -> DataFrame:
    """All tickets with typed dates and durations and their linked contact."""
    job = Job.start(spark, landing_root, "crm_tickets_sync")
    batch = shape_linked(records_of(job.table("crm_records"), "tickets"), TICKET_PROPERTIES,
                         contact_links(job.table("api_pages"), "tickets"), TICKET_COLUMNS)
    batch = batch.withColumns({
        "create_date": to_local_time("create_date"),
        "close_date": to_local_time("close_date"),
        "time_to_close": to_long_or_null("time_to_close"),
    })
    return load_insert_created(job, "crm_tickets", batch.select(*TICKET_COLUMNS))


def crm_feedback_sync(spark: SparkSession, landing_root: str) -> DataFrame:
    """All course feedback submissions with five answers and the linked contact."""
    job = Job.start(spark, landing_root, "crm_feedback_sync")
    batch = shape_linked(records_of(job.table("crm_records"), "feedback_submissions"), FEEDBACK_PROPERTIES,
                         contact_links(job.table("api_pages"), "feedback_submissions"), FEEDBACK_COLUMNS)
    return load_insert_created(job, "crm_feedback", batch.select(*FEEDBACK_COLUMNS))


def crm_landing_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Land every CRM record as a JSON line in the file its ``landed_path`` names."""
    job = Job.start(spark, landing_root, "crm_landing_files")
    written = write_jsonl_by_path(job.table("crm_records"), f"{job.store.root}/landing", "landed_path", "object_type")
    return job.store.write("crm_landing_manifest", written.select("landed_path", "object_type", "lines"))


def landing_changes(records: DataFrame) -> DataFrame:
    """Per record id, the properties that differ between its last two landings.

    Landings are ordered by (ingested_at, landed_path, line_no). The newest
    landing per id and the newest one strictly before it come from two
    ``max_by`` aggregates (map-side combined, so an id landed very often is
    reduced before the shuffle); the second joins each row to its id's one
    newest landing, a many-to-one join. A property present on one side only
    counts as changed; equal values, nulls included, do not.
    """
    arrival = F.struct("ingested_at", "landed_path", "line_no")
    rows = records.select("id", "properties", arrival.alias("_arrival"))
    newest = rows.groupBy("id").agg(
        F.max_by(F.struct("properties", "_arrival"), F.col("_arrival")).alias("_new")
    ).select("id", F.col("_new.properties").alias("_new_props"), F.col("_new._arrival").alias("_top"))
    before = rows.join(newest.select("id", "_top"), "id").where(F.col("_arrival") < F.col("_top"))
    previous = before.groupBy("id").agg(F.max_by(F.col("properties"), F.col("_arrival")).alias("_old_props"))
    pairs = newest.join(previous, "id")
    fields = F.array_union(
        F.coalesce(F.map_keys("_new_props"), F.array().cast("array<string>")),
        F.coalesce(F.map_keys("_old_props"), F.array().cast("array<string>")),
    )
    exploded = pairs.select("id", F.col("_top.ingested_at").alias("changed_at"), "_new_props", "_old_props",
                            F.explode(fields).alias("field"))
    old = F.try_element_at(F.col("_old_props"), F.col("field"))
    new = F.try_element_at(F.col("_new_props"), F.col("field"))
    has_old = F.coalesce(F.array_contains(F.map_keys("_old_props"), F.col("field")), F.lit(False))
    has_new = F.coalesce(F.array_contains(F.map_keys("_new_props"), F.col("field")), F.lit(False))
    changed = (has_old != has_new) | ~old.eqNullSafe(new)
    return exploded.where(changed).select(
        "id", "field", old.alias("old_value"), new.alias("new_value"), has_old.alias("was_present"),
        has_new.alias("is_present"), "changed_at",
    )


def crm_contact_changes(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per contact, the properties that changed between its last two landings."""
    job = Job.start(spark, landing_root, "crm_contact_changes")
    return landing_changes(records_of(job.table("crm_records"), "contacts"))


# Reference SQL (DuckDB, landing tables as views) ---------------------------------

def _local(expr: str) -> str:
    return f"try_cast(replace(nullif({expr}, ''), 'Z', '') AS TIMESTAMP) + INTERVAL 7 HOUR"


_CONTACT_SELECT = f"""
  id, 'https://crm.example.com/contacts/1234567/contact/' || id AS hubspot_link,
  properties['firstname'] AS full_name, properties['email'] AS email, properties['phone'] AS phone,
  properties['d_o_b'] AS date_of_birth, properties['truongdaihoc'] AS school, properties['chuyen_nganh_hoc'] AS major,
  properties['loai_hinh_cong_ty'] AS company_type, properties['vi_tri_cong_tac'] AS position,
  properties['cap_bac'] AS level, properties['chuong_trinh_hoc'] AS study_area,
  properties['b_n_thu_c_truong_nao'] AS area, properties['lifecyclestage'] AS lifecycle_stage,
  {_local("createdAt")} AS created_datetime, {_local("properties['lastmodifieddate']")} AS updated_datetime"""

_CONTACT_ROWS = """
SELECT * FROM crm_records
WHERE object_type = 'contacts' AND NOT archived
  AND (coalesce(length(properties['email']), 0) > 0 OR coalesce(length(properties['phone']), 0) > 0)"""

ALL_CONTACTS_SQL = f"""
SELECT {_CONTACT_SELECT}, TIMESTAMP '2025-01-01 07:00:00' AS ingested_at
FROM ({_CONTACT_ROWS}) r
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, landed_path DESC, line_no DESC) = 1
"""

CONTACTS_OF_DAY_SQL = f"""
SELECT {_CONTACT_SELECT}, TIMESTAMP '2024-06-03 07:00:00' AS ingested_at
FROM ({_CONTACT_ROWS}) r
WHERE {_local("properties['lastmodifieddate']")} >= TIMESTAMP '2024-06-02 00:00:00'
  AND {_local("properties['lastmodifieddate']")} < TIMESTAMP '2024-06-03 00:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, landed_path DESC, line_no DESC) = 1
"""

NEWEST_CONTACTS_SQL = f"""
WITH c AS (SELECT id, properties FROM ({_CONTACT_ROWS}) r
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1),
o AS (SELECT id, {_local("properties['createdate']")} AS created_datetime,
             row_number() OVER (ORDER BY {_local("properties['createdate']")} DESC NULLS LAST, id ASC) AS rank FROM c)
SELECT id, created_datetime, CAST(rank AS INTEGER) AS rank FROM o WHERE rank <= 10000
"""

DEALS_WITH_EMBEDDED_CONTACT_SQL = f"""
SELECT id, properties['dealname'] AS deal_name, properties['amount'] AS amount,
       properties['m_phi_u_thu'] AS contract_code, properties['ngay_bat_dau_hop_dong'] AS start_date,
       properties['ngay_ket_thuc_hop_dong'] AS end_date, properties['lop_dang_ky_cloned_'] AS main_registration_class,
       properties['lop_dang_ky_tang_kem'] AS free_registration_class,
       associations.contacts.results[1].id AS contact_id,
       {_local("createdAt")} AS created_datetime, {_local("properties['hs_lastmodifieddate']")} AS updated_datetime
FROM crm_records WHERE object_type = 'deals'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, landed_path DESC, line_no DESC) = 1
"""

CONTACT_LINKS_SQL = """
WITH pg AS (SELECT * FROM api_pages WHERE starts_with(entity, 'associations_')
            QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetched_at) = 1),
good AS (SELECT * FROM pg WHERE status IN (200, 207) AND coalesce(try(json_type(body)) = 'OBJECT', false)
           AND coalesce(coalesce(try(json_extract(body, '$.Success')), try(json_extract(body, '$.success')))::VARCHAR, '') <> 'false'),
res AS (SELECT g.fetch_id, g.fetched_at, replace(g.entity, 'associations_', '') AS object_type, x.rpos, x.r
        FROM good g, LATERAL (SELECT generate_subscripts(l, 1) AS rpos, unnest(l) AS r
                              FROM (SELECT coalesce(json_extract(g.body, '$.results[*]'), []) AS l)) x),
lk AS (SELECT res.*, json_extract_string(res.r, '$.from.id') AS from_id, y.lpos, y.link
       FROM res LEFT JOIN LATERAL (SELECT generate_subscripts(l, 1) AS lpos, unnest(l) AS link
                                   FROM (SELECT coalesce(json_extract(res.r, '$.to[*]'), []) AS l)) y ON true),
typed AS (SELECT *, json_extract_string(link, '$.toObjectId') AS to_id,
                 list_contains(CAST(json_extract(link, '$.associationTypes[*].typeId') AS INTEGER[]),
                               CASE object_type WHEN 'deals' THEN 3 WHEN 'tickets' THEN 16 ELSE 98 END) AS wanted
          FROM lk),
last_wanted AS (SELECT object_type, from_id, to_id FROM typed WHERE wanted AND to_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY object_type, from_id
                                           ORDER BY fetched_at DESC, fetch_id DESC, rpos DESC, lpos DESC) = 1)
SELECT t.object_type, t.from_id, count(t.lpos) AS link_count, any_value(w.to_id) AS contact_id
FROM typed t LEFT JOIN last_wanted w ON t.object_type = w.object_type AND t.from_id = w.from_id
GROUP BY 1, 2
"""


def _prop_sql(name: str) -> str:
    return f"r.properties['{name}']"


def _linked_sql(object_type: str, properties: dict, typed: dict | None = None, where: str = "true") -> str:
    """Latest landed row per id, its properties and the contact from the link pages."""
    typed = typed or {}
    picked = ", ".join(
        f"{typed.get(out, '{x}').format(x=_prop_sql(name))} AS {out}" for name, out in properties.items()
    )
    return f"""
WITH links AS ({CONTACT_LINKS_SQL}),
r AS (SELECT * FROM crm_records r WHERE object_type = '{object_type}' AND {where}
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, landed_path DESC, line_no DESC) = 1)
SELECT r.id, {picked}, l.contact_id,
       {_local("r.createdAt")} AS created_datetime, {_local("r.properties['hs_lastmodifieddate']")} AS updated_datetime
FROM r LEFT JOIN links l ON l.object_type = '{object_type}' AND l.from_id = r.id
"""


DEALS_OF_DAY_SQL = _linked_sql(
    "deals", DEAL_PROPERTIES,
    where=f"{_local(_prop_sql('hs_lastmodifieddate'))} >= TIMESTAMP '2024-06-02 00:00:00' "
          f"AND {_local(_prop_sql('hs_lastmodifieddate'))} < TIMESTAMP '2024-06-03 00:00:00'",
)
TICKETS_TABLE_SQL = _linked_sql("tickets", TICKET_PROPERTIES, typed={
    "create_date": _local("{x}"), "close_date": _local("{x}"),
    "time_to_close": "TRY_CAST(trim(nullif({x}, '')) AS BIGINT)",
})
FEEDBACK_TABLE_SQL = _linked_sql("feedback_submissions", FEEDBACK_PROPERTIES)

CONTACT_CHANGES_SQL = """
WITH r AS (SELECT id, properties, {'i': ingested_at, 'p': landed_path, 'l': line_no} AS a
           FROM crm_records WHERE object_type = 'contacts'),
newest AS (SELECT id, arg_max(properties, a) AS new_props, max(a) AS top FROM r GROUP BY id),
previous AS (SELECT r.id, arg_max(r.properties, r.a) AS old_props FROM r JOIN newest n ON r.id = n.id
             WHERE r.a < n.top GROUP BY r.id),
pairs AS (SELECT n.id, n.top.i AS changed_at, n.new_props, p.old_props FROM newest n JOIN previous p ON n.id = p.id),
f AS (SELECT *, unnest(list_distinct(list_concat(coalesce(map_keys(new_props), []), coalesce(map_keys(old_props), []))))
                AS field FROM pairs),
v AS (SELECT id, field, old_props[field] AS old_value, new_props[field] AS new_value,
             coalesce(list_contains(map_keys(old_props), field), false) AS was_present,
             coalesce(list_contains(map_keys(new_props), field), false) AS is_present, changed_at FROM f)
SELECT * FROM v WHERE was_present <> is_present OR old_value IS DISTINCT FROM new_value
"""
