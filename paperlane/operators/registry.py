"""The document-type registry: labels, their descriptions and their questions.

``doc_types`` holds labels and descriptions, ``type_prompts`` the ordered
(field, question) rows of each label.  Both are small and change through
the type editor, whose saves arrive as ``type_saves``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlane.functions import json as J
from paperlane.functions.sql_fragments import JSON_TEXT, TRIM_WS
from paperlane.functions.text import trim_ws

NO_MATCH = "NO_MATCH"


def spec_order_key() -> F.Column:
    """Sort key for prompt rows: order (NULL last), field, question (NULL last)."""
    return F.struct(
        F.col("sort_order").isNull().alias("o_null"),
        F.col("sort_order").alias("o"),
        F.col("field_name").isNull().alias("f_null"),
        F.col("field_name").alias("field_name"),
        F.col("retrieval_prompt").isNull().alias("p_null"),
        F.col("retrieval_prompt").alias("retrieval_prompt"),
    )


def type_label_list(doc_types: DataFrame) -> DataFrame:
    """One row: every non-NULL label, repeats kept, sorted by bytes, joined by ', '."""
    return doc_types.agg(
        F.coalesce(F.array_join(F.array_sort(F.collect_list("document_type")), ", "), F.lit("")).alias("labels")
    )


def extraction_specs(prompts: DataFrame) -> DataFrame:
    """Per label, its ordered (field, question) pairs, field names and count.

    Rows are ordered by ``sort_order`` (NULL last), then field name, then
    question.  ``collect_list`` order is not defined, so the order is imposed
    with ``array_sort`` on a key struct that leads with NULL flags.
    """
    ordered = F.array_sort(F.collect_list(spec_order_key()))
    return (
        prompts.where(F.col("document_type").isNotNull())
        .groupBy("document_type")
        .agg(ordered.alias("_rows"))
        .select(
            "document_type",
            F.transform("_rows", lambda r: F.struct(r["field_name"].alias("field_name"),
                                                    r["retrieval_prompt"].alias("retrieval_prompt"))).alias("spec"),
            F.transform("_rows", lambda r: r["field_name"]).alias("fields"),
            F.size("_rows").cast("int").alias("field_count"),
        )
    )


def list_doc_types(doc_types: DataFrame) -> DataFrame:
    """Labels for pickers with their ascending position (byte order, NULL last).

    The registry is small and fixed-size, so one ordered window is fine here.
    """
    w = Window.orderBy(F.col("document_type").asc_nulls_last())
    return doc_types.select("document_type", F.rank().over(w).cast("bigint").alias("position"))


def list_prompts(prompts: DataFrame, document_type: str = "PERMIT") -> DataFrame:
    """One type's questions in display order, with their position."""
    w = Window.orderBy(
        F.col("sort_order").asc_nulls_last(),
        F.col("field_name").asc_nulls_last(),
        F.col("retrieval_prompt").asc_nulls_last(),
    )
    return prompts.where(F.col("document_type") == F.lit(document_type)).select(
        "field_name", "retrieval_prompt", "sort_order", F.rank().over(w).cast("bigint").alias("position")
    )


def type_filter_options(doc_types: DataFrame) -> DataFrame:
    """Filter choices of the review screen: All, sorted labels, then NO_MATCH."""
    labels = F.array_sort(F.collect_set("document_type"))
    options = F.concat(
        F.array(F.lit("All")),
        labels,
        F.when(F.array_contains(labels, F.lit(NO_MATCH)), F.array().cast("array<string>"))
        .otherwise(F.array(F.lit(NO_MATCH))),
    )
    return doc_types.agg(options.alias("options")).select(
        F.posexplode("options").alias("pos", "label")
    ).select((F.col("pos") + 1).cast("int").alias("position"), "label")


def resolved_descriptions(doc_types: DataFrame) -> DataFrame:
    """One description per exact label: earliest ``created_at``, then smallest text."""
    return (
        doc_types.where(F.col("document_type").isNotNull())
        .groupBy("document_type")
        .agg(F.min(F.struct("created_at", "description")).alias("_d"))
        .select("document_type", F.col("_d.description").alias("description"))
    )


def describe_doc_type(doc_types: DataFrame, labels: DataFrame) -> DataFrame:
    """Description of each requested label (column ``label``); '' when unknown or NULL."""
    desc = resolved_descriptions(doc_types)
    return labels.join(desc, labels["label"] == desc["document_type"], "left").select(
        labels["label"], F.coalesce(desc["description"], F.lit("")).alias("description")
    )


def normalize_prompts(rows: DataFrame) -> DataFrame:
    """Clean prompt-editor grid rows before saving.

    A field written as ``name: question`` with no question is unpacked at its
    first colon; names and questions are trimmed; incomplete rows are dropped;
    orders become integers truncated toward zero, NULL giving 0.
    """
    field = F.col("field_name")
    prompt = F.col("retrieval_prompt")
    unpack = (prompt.isNull() | (prompt == "")) & F.contains(field, F.lit(":"))
    parts = F.split(field, ":", 2)
    name = trim_ws(F.when(unpack, parts[0]).otherwise(field))
    question = trim_ws(F.when(unpack, parts[1]).otherwise(prompt))
    order = F.coalesce(F.col("sort_order").try_cast("bigint"), F.lit(0).cast("bigint"))
    return (
        rows.where(F.col("document_type").isNotNull())
        .select("document_type", name.alias("field_name"), question.alias("retrieval_prompt"), order.alias("sort_order"))
        .where(F.col("field_name").isNotNull() & (F.col("field_name") != "")
               & F.col("retrieval_prompt").isNotNull() & (F.col("retrieval_prompt") != ""))
    )


def _save_order() -> F.Column:
    return F.struct("saved_at", "save_id")


def payload_prompt_rows(saves: DataFrame) -> DataFrame:
    """Flatten save payloads (JSON arrays) into prompt rows.

    Field names are trimmed, elements without a name or without a question are
    dropped, the question is kept as given, and the order is read as a number
    rounded half away from zero (NULL when missing or not numeric).
    """
    items = F.try_variant_get(J.parse("payload"), "$", J.VARRAY)
    exploded = saves.select("save_id", "document_type", "saved_at", F.explode(items).alias("item"))
    item = F.try_variant_get(F.col("item"), "$", J.VMAP)
    name_v = F.element_at(item, F.lit("field_name"))
    prompt_v = F.element_at(item, F.lit("retrieval_prompt"))
    order_v = F.element_at(item, F.lit("sort_order"))
    name = trim_ws(J.value_text(name_v))
    prompt = J.value_text(prompt_v)
    order = F.round(J.value_text(order_v).try_cast("decimal(38,9)"), 0).try_cast("decimal(38,0)")
    return (
        exploded.select(
            "save_id", "document_type",
            name.alias("field_name"), prompt.alias("retrieval_prompt"),
            order.alias("sort_order"), F.col("saved_at").alias("created_at"),
        )
        .where(F.col("field_name").isNotNull() & (F.col("field_name") != "") & F.col("retrieval_prompt").isNotNull())
    )


def valid_saves(saves: DataFrame) -> DataFrame:
    """Saves that took effect: those whose payload is a JSON array, even an empty one."""
    return saves.where(F.try_variant_get(J.parse("payload"), "$", J.VARRAY).isNotNull())


def configure_prompts(prompts: DataFrame, saves: DataFrame) -> DataFrame:
    """Apply the type editor's saves to the prompt registry.

    Each save whose payload is a JSON array replaces all questions of its
    type, so the final state of a type is its last valid save; a NULL, broken
    or non-array payload changes nothing.  Types never validly saved keep
    their rows as they are.
    """
    valid = valid_saves(saves)
    last = (
        valid.groupBy("document_type")
        .agg(F.max(_save_order()).alias("_last"))
        .select("document_type", F.col("_last.save_id").alias("save_id"))
    )
    new_rows = payload_prompt_rows(valid.join(last, ["document_type", "save_id"], "left_semi")).drop("save_id")
    kept = prompts.join(last, prompts["document_type"] == last["document_type"], "left_anti")
    cols = ["document_type", "field_name", "retrieval_prompt", "sort_order", "created_at"]
    return kept.select(*cols).unionByName(new_rows.select(*cols))


def replace_prompts(prompts: DataFrame, types: list[str], new_rows: DataFrame) -> DataFrame:
    """Replace all questions of the named types by ``new_rows``.

    The types are given explicitly, so a type whose new set is empty is
    cleared; other types keep their rows.
    """
    cols = ["document_type", "field_name", "retrieval_prompt", "sort_order", "created_at"]
    kept = prompts.where(~F.coalesce(F.col("document_type").isin(*types), F.lit(False)))
    added = new_rows.where(F.col("document_type").isin(*types))
    return kept.select(*cols).unionByName(added.select(*cols))


def register_doc_types(doc_types: DataFrame, saves: DataFrame) -> DataFrame:
    """Insert-only registration of the labels named by saves.

    A label (compared exactly) that neither the registry nor an earlier save
    has is added with the description and time of its first save; existing
    labels and descriptions never change.
    """
    first = (
        saves.groupBy("document_type")
        .agg(F.min(F.struct("saved_at", "save_id", "description")).alias("_f"))
        .select("document_type", F.col("_f.description").alias("description"), F.col("_f.saved_at").alias("created_at"))
    )
    known = doc_types.select("document_type").where(F.col("document_type").isNotNull()).distinct()
    added = first.join(known, "document_type", "left_anti")
    return doc_types.select("document_type", "description", "created_at").unionByName(added)


def with_question_versions(records: DataFrame, saves: DataFrame) -> DataFrame:
    """Add to every record the save of its type's questions in force when it was processed.

    Adds ``save_id``, ``saved_at`` and ``newer_saves``, which counts the type's saves since then.  Saves are summed up per
    type and day: what held when the day began, and the few saves made within
    it.  A record needs only the summary of its own day, so records and saves
    are never paired with each other.
    """
    made = valid_saves(saves).select(
        "document_type", F.date_trunc("day", "saved_at").alias("_day"), F.struct("saved_at", "save_id").alias("_save"))
    days = records.where(F.col("document_type").isNotNull()).select(
        "document_type", F.date_trunc("day", "created_at").alias("_day")).distinct()
    by_day = made.unionByName(days, allowMissingColumns=True).groupBy("document_type", "_day").agg(
        F.collect_list("_save").alias("_made"), F.max("_save").alias("_last"))
    daily, start = Window.partitionBy("document_type").orderBy("_day"), Window.unboundedPreceding
    # Later saves are all but those so far. Spark would sum up a frame from here to the end anew for every day.
    count = F.sum(F.size("_made"))
    later = count.over(daily.rowsBetween(start, Window.unboundedFollowing)) - count.over(daily.rowsBetween(start, 0))
    summary = by_day.select(
        "document_type", "_day", "_made", F.max("_last").over(daily.rowsBetween(start, -1)).alias("_before"),
        later.alias("_after"))
    joined = records.withColumn("_day", F.date_trunc("day", "created_at")).join(summary, ["document_type", "_day"], "left")
    in_force = F.filter("_made", lambda save: save["saved_at"] <= F.col("created_at"))
    save = F.coalesce(F.array_max(in_force), F.col("_before"))
    newer = F.col("_after") + F.size("_made") - F.size(in_force)
    return joined.select(*records.columns, save["save_id"].alias("save_id"), save["saved_at"].alias("saved_at"),
                         F.coalesce(newer, F.lit(0)).cast("bigint").alias("newer_saves"))


def record_question_versions(records: DataFrame, saves: DataFrame) -> DataFrame:
    """For every record, the save of its type's questions in force when it was processed, and how many came since."""
    return with_question_versions(records.select("file_name", "batch_id", "created_at", "document_type"), saves)


def labels_not_upper(doc_types: DataFrame, updated: DataFrame) -> DataFrame:
    """Newly registered labels that are not upper case: the classifier's
    upper-cased answer can never find their questions."""
    new = updated.join(doc_types.select("document_type").distinct(), "document_type", "left_anti")
    return new.where(F.col("document_type") != F.upper(trim_ws("document_type"))).select("document_type")


def registry_audit(doc_types: DataFrame, prompts: DataFrame) -> DataFrame:
    """Per label in either table, the registry problems that break extraction."""
    name = trim_ws("field_name")
    blank = F.col("field_name").isNull() | (name == "")
    stats = prompts.groupBy("document_type").agg(
        F.count(F.lit(1)).alias("prompt_rows"),
        F.count_if(blank).alias("blank_names"),
        (F.count_if(~blank) - F.count_distinct(F.when(~blank, name))).alias("repeated_names"),
        F.count_if(F.col("sort_order").isNull()).alias("null_orders"),
        F.count_if(F.col("retrieval_prompt").isNull() | (trim_ws("retrieval_prompt") == "")).alias("empty_prompts"),
    )
    registered = doc_types.where(F.col("document_type").isNotNull()).select("document_type").distinct() \
        .withColumn("registered", F.lit(True))
    keys = doc_types.select("document_type").unionByName(prompts.select("document_type")).distinct()
    label = F.col("k.document_type")
    return (
        keys.alias("k")
        .join(stats.alias("s"), label.eqNullSafe(F.col("s.document_type")), "left")
        .join(registered.alias("r"), label == F.col("r.document_type"), "left")
        .select(
            label.alias("document_type"),
            F.coalesce(F.col("r.registered"), F.lit(False)).alias("registered"),
            *[F.coalesce(F.col(f"s.{c}"), F.lit(0)).cast("bigint").alias(c)
              for c in ("prompt_rows", "blank_names", "repeated_names", "null_orders", "empty_prompts")],
            (label.isNotNull() & (label == F.upper(trim_ws(label)))).alias("reachable"),
        )
    )


def label_registry_mismatch(records: DataFrame, doc_types: DataFrame) -> DataFrame:
    """Classify stored labels against the registry.

    Records are reduced to one row per label before meeting the registry, so
    the join input is tiny whatever the size of the records table.
    """
    per_label = records.groupBy("document_type").agg(F.count(F.lit(1)).alias("records"))
    labels = doc_types.where(F.col("document_type").isNotNull())
    exact = labels.select(F.col("document_type").alias("exact_label")).distinct()
    norm = labels.groupBy(F.upper(trim_ws("document_type")).alias("norm")).agg(
        F.min("document_type").alias("norm_label"))
    dt = F.col("document_type")
    joined = (
        per_label.join(exact, dt == F.col("exact_label"), "left")
        .join(norm, F.upper(trim_ws(dt)) == F.col("norm"), "left")
    )
    kind = (
        F.when(F.col("exact_label").isNotNull(), "exact")
        .when(F.col("norm_label").isNotNull(), "case_or_space")
        .when(dt == F.lit(NO_MATCH), "no_match")
        .when(dt.isNull() | (trim_ws(dt) == ""), "empty")
        .otherwise("unknown")
    )
    return joined.select(
        "document_type", F.col("records").cast("bigint"),
        F.coalesce("exact_label", "norm_label").alias("matched_label"), kind.alias("kind"),
    )


def route_mix(records: DataFrame, prompts: DataFrame) -> DataFrame:
    """How stored labels route against the current prompt registry."""
    per_label = records.groupBy("document_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("file_name").alias("files"))
    sizes = prompts.where(F.col("document_type").isNotNull()).groupBy(
        F.col("document_type").alias("p_type")).agg(F.count(F.lit(1)).alias("spec_size"))
    joined = per_label.join(sizes, F.col("document_type") == F.col("p_type"), "left")
    size = F.coalesce(F.col("spec_size"), F.lit(0)).cast("bigint")
    route = (
        F.when(F.col("document_type") == F.lit(NO_MATCH), "no_match")
        .when(F.col("document_type").isNull() | (size == 0), "no_prompts")
        .otherwise("extract")
    )
    return joined.select("document_type", route.alias("route"), size.alias("spec_size"),
                         F.col("records").cast("bigint"), F.col("files").cast("bigint"))


# Expected results stated as DuckDB SQL (tables as views) stating what the queries above return.
_TW = TRIM_WS

TYPE_LABEL_LIST_SQL = """
SELECT coalesce(string_agg(document_type, ', ' ORDER BY document_type), '') AS labels FROM doc_types
"""

EXTRACTION_SPECS_SQL = """
SELECT document_type,
       list({'field_name': field_name, 'retrieval_prompt': retrieval_prompt}
            ORDER BY sort_order NULLS LAST, field_name NULLS LAST, retrieval_prompt NULLS LAST) AS spec,
       list(field_name ORDER BY sort_order NULLS LAST, field_name NULLS LAST, retrieval_prompt NULLS LAST) AS fields,
       CAST(count(*) AS INTEGER) AS field_count
FROM type_prompts WHERE document_type IS NOT NULL GROUP BY document_type
"""

LIST_DOC_TYPES_SQL = """
SELECT document_type, rank() OVER (ORDER BY document_type ASC NULLS LAST) AS position FROM doc_types
"""

LIST_PROMPTS_SQL = """
SELECT field_name, retrieval_prompt, sort_order,
       rank() OVER (ORDER BY sort_order NULLS LAST, field_name NULLS LAST, retrieval_prompt NULLS LAST) AS position
FROM type_prompts WHERE document_type = 'PERMIT'
"""

TYPE_FILTER_OPTIONS_SQL = """
WITH l AS (SELECT DISTINCT document_type AS label FROM doc_types WHERE document_type IS NOT NULL),
o AS (
  SELECT 1 AS position, 'All' AS label
  UNION ALL SELECT 1 + row_number() OVER (ORDER BY label), label FROM l
  UNION ALL SELECT (SELECT count(*) FROM l) + 2, 'NO_MATCH'
            WHERE NOT EXISTS (SELECT 1 FROM l WHERE label = 'NO_MATCH'))
SELECT CAST(position AS INTEGER) AS position, label FROM o
"""

DESCRIBE_DOC_TYPE_SQL = """
WITH req(label) AS (VALUES ('PERMIT'), ('Receipt'), ('RECEIPT'), ('INVOICE'), ('CLAIM'), ('NEW_TYPE')),
d AS (SELECT document_type, description FROM doc_types WHERE document_type IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY document_type ORDER BY created_at, description NULLS FIRST) = 1)
SELECT r.label, coalesce(d.description, '') AS description FROM req r LEFT JOIN d ON d.document_type = r.label
"""

NORMALIZE_PROMPTS_SQL = f"""
WITH r AS (
  SELECT document_type, field_name AS f, retrieval_prompt AS p, sort_order,
         coalesce((retrieval_prompt IS NULL OR retrieval_prompt = '') AND contains(field_name, ':'), false) AS do_split
  FROM type_prompts WHERE document_type IS NOT NULL),
s AS (
  SELECT document_type,
         {_TW.format("CASE WHEN do_split THEN split_part(f, ':', 1) ELSE f END")} AS field_name,
         {_TW.format("CASE WHEN do_split THEN substr(f, strpos(f, ':') + 1) ELSE p END")} AS retrieval_prompt,
         coalesce(CAST(trunc(sort_order) AS BIGINT), 0) AS sort_order
  FROM r)
SELECT * FROM s WHERE field_name IS NOT NULL AND field_name <> '' AND retrieval_prompt IS NOT NULL AND retrieval_prompt <> ''
"""

REGISTER_DOC_TYPES_SQL = """
WITH f AS (
  SELECT document_type, description, saved_at AS created_at FROM type_saves
  QUALIFY row_number() OVER (PARTITION BY document_type ORDER BY saved_at, save_id) = 1)
SELECT document_type, description, created_at FROM doc_types
UNION ALL
SELECT * FROM f WHERE document_type NOT IN (SELECT document_type FROM doc_types WHERE document_type IS NOT NULL)
"""

REGISTRY_AUDIT_SQL = f"""
WITH k AS (SELECT document_type FROM doc_types UNION SELECT document_type FROM type_prompts),
t AS (SELECT *, {_TW.format("field_name")} AS tw,
             field_name IS NULL OR {_TW.format("field_name")} = '' AS blank FROM type_prompts),
p AS (
  SELECT document_type, count(*) AS prompt_rows,
         count(*) FILTER (WHERE blank) AS blank_names,
         count(*) FILTER (WHERE NOT blank) - count(DISTINCT CASE WHEN NOT blank THEN tw END) AS repeated_names,
         count(*) FILTER (WHERE sort_order IS NULL) AS null_orders,
         count(*) FILTER (WHERE retrieval_prompt IS NULL OR {_TW.format("retrieval_prompt")} = '') AS empty_prompts
  FROM t GROUP BY document_type)
SELECT k.document_type,
       EXISTS (SELECT 1 FROM doc_types d WHERE d.document_type = k.document_type) AS registered,
       coalesce(p.prompt_rows, 0) AS prompt_rows, coalesce(p.blank_names, 0) AS blank_names,
       coalesce(p.repeated_names, 0) AS repeated_names, coalesce(p.null_orders, 0) AS null_orders,
       coalesce(p.empty_prompts, 0) AS empty_prompts,
       coalesce(k.document_type = upper({_TW.format("k.document_type")}), false) AS reachable
FROM k LEFT JOIN p ON p.document_type IS NOT DISTINCT FROM k.document_type
"""

LABEL_REGISTRY_MISMATCH_SQL = f"""
WITH l AS (SELECT document_type, count(*) AS records FROM raw_records GROUP BY document_type),
ex AS (SELECT DISTINCT document_type AS lbl FROM doc_types WHERE document_type IS NOT NULL),
nm AS (SELECT upper({_TW.format("document_type")}) AS norm, min(document_type) AS lbl
       FROM doc_types WHERE document_type IS NOT NULL GROUP BY 1)
SELECT l.document_type, l.records, coalesce(ex.lbl, nm.lbl) AS matched_label,
       CASE WHEN ex.lbl IS NOT NULL THEN 'exact'
            WHEN nm.lbl IS NOT NULL THEN 'case_or_space'
            WHEN l.document_type = 'NO_MATCH' THEN 'no_match'
            WHEN l.document_type IS NULL OR {_TW.format("l.document_type")} = '' THEN 'empty'
            ELSE 'unknown' END AS kind
FROM l LEFT JOIN ex ON ex.lbl = l.document_type
       LEFT JOIN nm ON nm.norm = upper({_TW.format("l.document_type")})
"""

ROUTE_MIX_SQL = """
WITH l AS (SELECT document_type, count(*) AS records, count(DISTINCT file_name) AS files
           FROM raw_records GROUP BY document_type),
s AS (SELECT document_type, count(*) AS n FROM type_prompts WHERE document_type IS NOT NULL GROUP BY 1)
SELECT l.document_type,
       CASE WHEN l.document_type = 'NO_MATCH' THEN 'no_match'
            WHEN l.document_type IS NULL OR coalesce(s.n, 0) = 0 THEN 'no_prompts'
            ELSE 'extract' END AS route,
       coalesce(s.n, 0) AS spec_size, l.records, l.files
FROM l LEFT JOIN s ON s.document_type = l.document_type
"""

_SQL_TEXT = JSON_TEXT

CONFIGURE_PROMPTS_SQL = f"""
WITH s AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN CAST(payload AS JSON) END AS arr
           FROM type_saves),
last AS (SELECT document_type, arr FROM s WHERE arr IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY document_type ORDER BY saved_at DESC, save_id DESC) = 1),
e AS (SELECT document_type, unnest(CAST(arr AS JSON[])) AS item FROM last),
r AS (SELECT document_type,
             {_TW.format(_SQL_TEXT.format("json_extract(item, '$.field_name')"))} AS field_name,
             {_SQL_TEXT.format("json_extract(item, '$.retrieval_prompt')")} AS retrieval_prompt,
             CAST(round(TRY_CAST({_SQL_TEXT.format("json_extract(item, '$.sort_order')")} AS DECIMAL(38, 9)), 0)
                  AS DECIMAL(38, 0)) AS sort_order
      FROM e WHERE json_type(item) = 'OBJECT')
SELECT document_type, field_name, retrieval_prompt, sort_order FROM r
WHERE field_name IS NOT NULL AND field_name <> '' AND retrieval_prompt IS NOT NULL
UNION ALL
SELECT document_type, field_name, retrieval_prompt, sort_order FROM type_prompts
WHERE document_type IS NULL OR document_type NOT IN (SELECT document_type FROM last)
"""

RECORD_QUESTION_VERSIONS_SQL = """
WITH v AS (
  SELECT document_type AS saved_type, saved_at, save_id FROM type_saves
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END),
d AS (SELECT DISTINCT document_type, created_at FROM raw_records),
m AS (
  SELECT document_type, created_at,
         max({'saved_at': saved_at, 'save_id': save_id}) FILTER (WHERE saved_at <= created_at) AS s,
         count(*) FILTER (WHERE saved_at > created_at) AS newer_saves
  FROM d LEFT JOIN v ON saved_type = document_type GROUP BY ALL)
SELECT r.file_name, r.batch_id, r.created_at, r.document_type, m.s.save_id AS save_id, m.s.saved_at AS saved_at, newer_saves
FROM raw_records r JOIN m ON r.created_at = m.created_at AND r.document_type IS NOT DISTINCT FROM m.document_type
"""
