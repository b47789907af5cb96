"""De-duplication of pooled provider records.

Two readings of the same four-phase workflow are provided.

*Literal* phases reproduce what the original row-order code computes, quirks
included: exact copies (phase 1), one survivor per chip key (phase 2), the
alias-chip pass with its tail trim (phase 3) and the postcode pass with its
swapped chip subsets (phase 4). Every phase is one grouped aggregate with
``min_by``/``max_by`` over the processing order, which combines map-side, so a
hot key never reaches one task whole.

*Clustered* merging implements what the workflow is meant to do: records are
linked by exact copies, shared chips and postcode rules, clusters are the
connected components of those links, and each cluster keeps its first record
with a merged status.

The processing order is dense records before sparse ones, then record id.
``B`` is name, birth month, breed and sex, matched exactly with null equal to
null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyho.functions.records import has_several_values, is_sparse, key_digest, missing_count, quoted, record_order, row_struct, text_digest
from tallyho.operators.components import component_labels, links_between
from tallyho.operators.joins import join_null_safe
from tallyho.operators.ranking import keep_first_rows
from tallyho.schemas import IDENTITY_COLUMNS, PAYLOAD_COLUMNS, RECORD_COLUMNS
from tallyho.session import checkpoint_root

B = IDENTITY_COLUMNS
CHIP_KEY = B + ["chip"]
POSTCODE_KEY = ["postcode"] + B
ORDER = ["sparse", "record_id"]
# All that linking and merging look at, apart from the text of copies; the other columns only travel with the survivors.
RULE_COLUMNS = ["record_id", *B, "chip", "chip2", "postcode", "status", "sparse"]


def with_missing(records: DataFrame) -> DataFrame:
    """Add ``missing`` (nulls among the 25 non-id columns) and ``sparse`` (missing > 14)."""
    return records.withColumn("missing", missing_count(PAYLOAD_COLUMNS)).withColumn("sparse", is_sparse("missing"))


def _ensure_missing(records: DataFrame) -> DataFrame:
    return records if "sparse" in records.columns else with_missing(records)


def _row(columns: list[str]) -> Column:
    return row_struct(columns)


def _first_per_key(df: DataFrame, keys: list[str], order: Column, conflict_status: bool) -> DataFrame:
    """First row per key by ``order``; its status becomes 'Dead' if the key's statuses disagree."""
    cols = df.columns
    agg = [F.min_by(_row(cols), order).alias("__r")]
    if conflict_status:
        agg.append(has_several_values("status").alias("__conflict"))
    grouped = df.groupBy(*keys).agg(*agg)
    if not conflict_status:
        return grouped.select("__r.*")
    status = F.when(F.col("__conflict"), F.lit("Dead")).otherwise(F.col("__r.status"))
    return grouped.select("__r.*", status.alias("__status")).withColumn("status", F.col("__status")).drop("__status")


# --- literal phases -------------------------------------------------------------------------


def exact_copy_removal(records: DataFrame) -> DataFrame:
    """Phase 1: of dense rows equal in all 25 non-id columns keep the lowest record id;
    keep every sparse row. Adds ``missing`` and ``sparse``."""
    r = _ensure_missing(records)
    dense = r.where(~F.col("sparse"))
    kept = dense.groupBy(*PAYLOAD_COLUMNS, "missing", "sparse").agg(F.min("record_id").alias("record_id"))
    cols = RECORD_COLUMNS + ["missing", "sparse"]
    return kept.select(*cols).unionByName(r.where(F.col("sparse")).select(*cols))


def chip_key_merge(records: DataFrame) -> DataFrame:
    """Phase 2: one row per chip key (B plus chip, null equal to null), the first by order;
    'Dead' when the key holds two or more distinct statuses, null counted."""
    r = _ensure_missing(records)
    return _first_per_key(r, CHIP_KEY, record_order(), conflict_status=True)


def alias_merge_literal(merged: DataFrame) -> DataFrame:
    """Phase 3 as the original code computes it, on the phase-2 output.

    With A the rows having a second chip, m = |A| and s the distinct (B, chip2)
    among A: drop every row whose (B, chip) is some alias (B, chip2), then drop
    the last m - s remaining rows by order. Statuses are left unchanged.
    """
    aliases = merged.where(F.col("chip2").isNotNull())
    m = aliases.count()
    alias_keys = aliases.select(*B, F.col("chip2").alias("chip")).distinct()
    s = alias_keys.count()
    kept = join_null_safe(merged, alias_keys, CHIP_KEY, "left_anti")
    trim = m - s
    if trim <= 0:
        return kept
    remaining = kept.count()
    return keep_first_rows(kept, ORDER, remaining - trim, total=remaining)


def postcode_merge_literal(rows: DataFrame) -> DataFrame:
    """Phase 4 as the original code computes it, on the phase-3 output.

    Groups are (postcode, B), null equal to null. Of the chipped rows only the
    last per (group, status) take part; chipless rows come first. The survivor
    is the group's first chipless row, else the earliest of those last-per-status
    chipped rows; it is 'Dead' when the group holds two or more statuses.
    """
    cols = rows.columns
    chipped = rows.where(F.col("chip").isNotNull())
    chipless = rows.where(F.col("chip").isNull())
    last_per_status = (
        chipped.groupBy(*POSTCODE_KEY, "status").agg(F.max_by(_row(cols), record_order()).alias("__r")).select("__r.*")
    )
    candidates = chipless.withColumn("__chipped", F.lit(False)).unionByName(
        last_per_status.select(*cols).withColumn("__chipped", F.lit(True))
    )
    order = F.struct(F.col("__chipped"), F.col("sparse"), F.col("record_id"))
    merged = _first_per_key(candidates, POSTCODE_KEY, order, conflict_status=True)
    return merged.drop("__chipped")


def literal_phases(records: DataFrame) -> dict[str, DataFrame]:
    """Outputs of the four literal phases, keyed by phase name.

    The phases after the first work on ``RULE_COLUMNS``; the other columns join the rows that are left."""
    checkpoint_root(records.sparkSession)
    r = _ensure_missing(records)
    p1 = exact_copy_removal(r)
    # Phase 2 on the raw records equals phase 2 after phase 1: exact copies share
    # their chip key and status, and a key's first record is never a later copy.
    p2 = chip_key_merge(r.select(*RULE_COLUMNS)).checkpoint()
    p3 = alias_merge_literal(p2)
    p4 = postcode_merge_literal(p3)
    later = {"chip_key": p2, "alias_chip": p3, "postcode": p4}
    return {"exact_copies": p1} | {name: with_status(r, rows.select("record_id", "status")) for name, rows in later.items()}


PHASES = ["exact_copies", "chip_key", "alias_chip", "postcode"]


def deduplicate(records: DataFrame, mode: str = "literal", stop_after: str | None = None) -> DataFrame:
    """Run de-duplication in one of two readings.

    ``mode="literal"`` runs the original four phases, optionally stopping after
    one of ``PHASES``; ``mode="clustered"`` links records into clusters and keeps
    one merged record per cluster (``stop_after`` does not apply).
    """
    if mode == "clustered":
        r = with_missing(records)
        return merge_clusters(r, cluster_labels(r))
    if mode != "literal":
        raise ValueError(f"unknown mode {mode!r}; use 'literal' or 'clustered'")
    phases = literal_phases(records)
    name = stop_after or PHASES[-1]
    if name not in phases:
        raise ValueError(f"unknown phase {name!r}; one of {PHASES}")
    return phases[name]


def literal_output(phase4: DataFrame) -> DataFrame:
    """The literal workflow's written columns: the record, ``missing`` and ``chip_yes``
    (true when the first chip is missing, as the original flag is computed)."""
    return phase4.select(*RECORD_COLUMNS, "missing", F.col("chip").isNull().alias("chip_yes"))


# --- clustered merging ----------------------------------------------------------------------

_COPY_COLUMNS = [c for c in PAYLOAD_COLUMNS if c not in B and c != "name_raw"]


def _as_text(c: str, dtype: str) -> str:
    if dtype == "timestamp":
        return f"CAST(unix_micros({quoted(c)}) AS STRING)"
    if dtype == "double":
        return f"CAST({quoted(c)} + 0D AS STRING)"  # negative zero equals zero
    return f"CAST({quoted(c)} AS STRING)"


def _json_text(records: DataFrame, columns: list[str]) -> Column:
    """The exact JSON text of ``columns``, nulls included."""
    types = dict(records.dtypes)
    return F.expr("to_json(array(" + ", ".join(_as_text(c, types[c]) for c in columns) + "))")


def rule_columns(records: DataFrame, *others: str) -> DataFrame:
    """``RULE_COLUMNS``, ``others`` and ``copy_text``, which tells whether two records are exact copies.

    Copies holding a chip, second chip or postcode are already linked by the chip and postcode
    rules, so the text is set only for dense records without any of them."""
    r = _ensure_missing(records)
    bare = ~F.col("sparse") & F.col("chip").isNull() & F.col("chip2").isNull() & F.col("postcode").isNull()
    return r.select(*RULE_COLUMNS, *others, F.when(bare, _json_text(r, _COPY_COLUMNS)).alias("copy_text"))


def link_memberships(records: DataFrame, scope: tuple[str, ...] = (), node: str = "record_id") -> DataFrame:
    """(node, kind, B..., scope..., value): records sharing all of these are linked.

    ``scope`` adds columns every link must also agree on (for example an as-of
    batch), and ``node`` names the column identifying graph nodes.

    * ``x``: dense records identical in every column but record id and name_raw
      (value is the exact JSON text of the other 20 columns), among records with
      no chip, second chip or postcode (the other copies are linked below);
    * ``c``: records sharing a non-null value among chip and chip2;
    * ``p``: records lacking both chips at a non-null postcode, together with the
      first record by order there with a non-null chip.
    """
    r = records if "copy_text" in records.columns else rule_columns(records, *scope, *([node] if node != "record_id" else []))
    ident = B + list(scope)
    copies = r.where("copy_text is not null").select(
        F.col(node).alias("node"), F.lit("x").alias("kind"), *ident, F.col("copy_text").alias("value")
    )
    chips = r.select(
        F.col(node).alias("node"),
        F.lit("c").alias("kind"),
        *ident,
        F.explode(F.array_distinct(F.filter(F.array("chip", "chip2"), lambda v: v.isNotNull()))).alias("value"),
    )
    both_null = F.col("chip").isNull() & F.col("chip2").isNull()
    located = F.col("postcode").isNotNull()
    chipless = r.where(both_null & located).select(
        F.col(node).alias("node"), F.lit("p").alias("kind"), *ident, F.col("postcode").alias("value")
    )
    first_chipped = (
        r.where(F.col("chip").isNotNull() & located)
        .groupBy(*ident, "postcode")
        .agg(F.min_by(node, record_order()).alias("node"))
        .select("node", F.lit("p").alias("kind"), *ident, F.col("postcode").alias("value"))
    )
    return copies.unionByName(chips).unionByName(chipless).unionByName(first_chipped)


def family_labels(records: DataFrame) -> DataFrame:
    """(record_id, label) for every record, in groups that no cluster leaves, whichever records are still to come.

    Which chipped record stands for a postcode changes as records arrive, so that clusters can part again.
    Families link all records of equal B at a postcode instead; further records only ever join them."""
    values = F.filter(F.array("chip", "chip2", F.concat(F.lit("@"), "postcode"), F.concat(F.lit("="), "copy_text")), lambda v: v.isNotNull())
    members = records.select(F.col("record_id").alias("node"), *B, F.explode(F.array_distinct(values)).alias("value"))
    return _all_labelled(records, component_labels(links_between(members, "node", B + ["value"])), "record_id")


def cluster_labels(records: DataFrame, scope: tuple[str, ...] = (), node: str = "record_id") -> DataFrame:
    """(node, label) for every record; label is the lowest node of its cluster."""
    r = _ensure_missing(records)
    keys = ["kind"] + B + list(scope) + ["value"]
    return _all_labelled(r, component_labels(links_between(link_memberships(r, scope, node), "node", keys)), node)


def _all_labelled(records: DataFrame, labels: DataFrame, node: str) -> DataFrame:
    return (
        records.select(node)
        .join(labels.select(F.col("node").alias(node), "label"), node, "left")
        .select(node, F.coalesce(F.col("label"), F.col(node)).alias("label"))
    )


def labels_and_phase_rows(records: DataFrame) -> tuple[DataFrame, list[tuple[str, int]]]:
    """``cluster_labels``, and the rows left after linking copies, then first chips, then aliases.

    Chips are clustered first, and postcode links join those clusters. Copies that hold a chip
    share it, so only copies without one count beside the chip clusters."""
    r = _ensure_missing(records)
    links, keys = link_memberships(r), ["kind"] + B + ["value"]
    chips = component_labels(links_between(links.where("kind = 'c'"), "node", keys)).where("node <> label").checkpoint()
    others = links_between(links.where("kind <> 'c'"), "node", keys)
    labels = _all_labelled(r, component_labels(others.union(chips)), "record_id")
    left = _rows_without_copies(r)
    chip_keys = r.where(F.col("chip").isNotNull()).select(key_digest(CHIP_KEY)).distinct().count()
    chipped = r.where(F.col("chip").isNotNull() | F.col("chip2").isNotNull()).count()
    aliased = left["bare"] + chipped - chips.count()
    return labels, [("exact_copies", left["rows"]), ("chip_key", left["unchipped"] + chip_keys), ("alias_chip", aliased)]


def _rows_without_copies(records: DataFrame) -> Row:
    """How many rows ``exact_copy_removal`` keeps: all, without a first chip, and without either chip.

    Rows are compared by a digest of their text, so that no whole record is shuffled to be counted."""
    digest = text_digest(_json_text(records, PAYLOAD_COLUMNS))
    no_chip = F.col("chip").isNull()
    marked = records.select("sparse", no_chip.alias("unchipped"), (no_chip & F.col("chip2").isNull()).alias("bare"), digest.alias("digest"))
    flags = ["unchipped", "bare"]
    kept = marked.where("not sparse").select(*flags, "digest").distinct().select(*flags).unionByName(marked.where("sparse").select(*flags))
    return kept.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(c) for c in flags]).first()


def _dead_or_first_status() -> list[Column]:
    status = F.col("status")
    return [
        F.max((status == F.lit("Dead")).cast("int")).alias("__dead"),
        F.min_by(status, F.when(status.isNotNull(), record_order())).alias("__first_status"),
    ]


def cluster_survivors(records: DataFrame, labels: DataFrame, node: str = "record_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """(record_id, status, members, carry...) of each cluster: its first record by order, status 'Dead'
    if any member's status is exactly 'Dead', else the first non-null status, and its size.
    ``carry`` names columns constant within a cluster to keep beside the record."""
    members = records.select(*dict.fromkeys([node, "record_id", "sparse", "status", *carry])).join(labels, node)
    grouped = members.groupBy("label", *carry).agg(
        F.min(record_order())["record_id"].alias("record_id"), F.count(F.lit(1)).alias("members"), *_dead_or_first_status()
    )
    status = F.when(F.col("__dead") == 1, F.lit("Dead")).otherwise(F.col("__first_status"))
    return grouped.select("record_id", status.alias("status"), "members", *carry)


def with_status(records: DataFrame, found: DataFrame) -> DataFrame:
    """The records listed in ``found`` by ``record_id``, with its status and further columns in place of their own.

    The few columns of ``found`` are hashed, so that whole records are neither sorted nor spilled."""
    return records.drop(*[c for c in found.columns if c != "record_id"]).join(found.hint("shuffle_hash"), "record_id")


def merge_clusters(records: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per cluster: its first record with the merged status and ``members`` (see ``cluster_survivors``).

    Only survivors are shuffled whole, once, after all clusters have been settled on a few columns."""
    r = _ensure_missing(records)
    return with_status(r, cluster_survivors(r, labels)).select(*RECORD_COLUMNS, "members")


def crosswalk(records: DataFrame, labels: DataFrame) -> DataFrame:
    """(record_id, survivor_id, cluster_size) for every record."""
    r = _ensure_missing(records).select("record_id", "sparse").join(labels, "record_id")
    heads = r.groupBy("label").agg(
        F.min_by("record_id", record_order()).alias("survivor_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return r.join(heads, "label").select("record_id", "survivor_id", "cluster_size")


def postcode_targets(records: DataFrame) -> DataFrame:
    """For each record lacking both chips at a non-null postcode: the first record by
    order with equal B and postcode and a chip, else the first such chipless one."""
    r = _ensure_missing(records)
    both_null = F.col("chip").isNull() & F.col("chip2").isNull()
    located = r.where(F.col("postcode").isNotNull())
    firsts = located.groupBy(*B, "postcode").agg(
        F.min_by("record_id", F.when(F.col("chip").isNotNull(), record_order())).alias("__chipped"),
        F.min_by("record_id", F.when(both_null, record_order())).alias("__chipless"),
    )
    chipless = located.where(both_null).select("record_id", *B, "postcode")
    return join_null_safe(chipless, firsts, B + ["postcode"]).select(
        "record_id",
        F.coalesce(F.col("__chipped"), F.col("__chipless")).alias("target_id"),
        F.col("__chipped").isNotNull().alias("has_chip"),
    )


# --- checks before merging ------------------------------------------------------------------


def alias_anomalies(records: DataFrame) -> DataFrame:
    """(record_id, kind) for second-chip entries that break alias merging:
    'self' (chip2 equals chip), 'swapped' (another record of equal B holds the two
    chips the other way round) and 'colliding' (another record of equal B has the
    same chip2 with a different chip, null counted as a value)."""
    a = records.where(F.col("chip2").isNotNull()).select("record_id", *B, "chip", "chip2")
    self_alias = a.where(F.col("chip") == F.col("chip2")).select("record_id", F.lit("self").alias("kind"))
    pairs = a.where(F.col("chip").isNotNull()).groupBy(*B, "chip", "chip2").agg(F.count(F.lit(1)).alias("__n"))
    mirrored = pairs.select(*B, F.col("chip2").alias("chip"), F.col("chip").alias("chip2"), "__n")
    swapped = (
        join_null_safe(a.where(F.col("chip").isNotNull()), mirrored, B + ["chip", "chip2"])
        .where(F.when(F.col("chip") == F.col("chip2"), F.col("__n") >= 2).otherwise(F.col("__n") >= 1))
        .select("record_id", F.lit("swapped").alias("kind"))
    )
    chip = F.col("chip")
    by_alias = a.groupBy(*B, "chip2").agg(
        (
            F.coalesce(F.min(chip) != F.max(chip), F.lit(False))
            | ((F.count(chip) > 0) & (F.count(chip) < F.count(F.lit(1))))
        ).alias("__collide")
    )
    colliding = (
        join_null_safe(a, by_alias.where("__collide"), B + ["chip2"])
        .select("record_id", F.lit("colliding").alias("kind"))
    )
    return self_alias.unionByName(swapped).unionByName(colliding)


def chipless_identity_collisions(records: DataFrame) -> DataFrame:
    """Identities (B) whose chipless records sit at two or more distinct postcodes."""
    r = _ensure_missing(records).where(F.col("chip").isNull())
    return (
        r.groupBy(*B)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("postcode").alias("postcodes"),
            F.sum(F.col("sparse").cast("long")).alias("sparse_records"),
        )
        .where(F.col("postcodes") >= 2)
    )


def status_conflict_groups(records: DataFrame) -> DataFrame:
    """Chip keys (B plus a non-null chip) whose records disagree on status."""
    status = F.col("status")
    return (
        records.where(F.col("chip").isNotNull())
        .groupBy(*CHIP_KEY)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sort_array(F.collect_set(status)).alias("statuses"),
            F.max(status.isNull()).alias("null_status"),
            has_several_values("status").alias("__conflict"),
        )
        .where("__conflict")
        .drop("__conflict")
    )


def mark_chip_key_duplicates(records: DataFrame) -> DataFrame:
    """(record_id, key_rows, repeated): how many records share each record's chip key."""
    sizes = records.groupBy(*CHIP_KEY).agg(F.count(F.lit(1)).alias("key_rows"))
    return join_null_safe(records.select("record_id", *CHIP_KEY), sizes, CHIP_KEY).select(
        "record_id", "key_rows", (F.col("key_rows") > 1).alias("repeated")
    )
