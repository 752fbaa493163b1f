"""Applying the harvest change feed, and the audit log it produces.

The legacy trigger logged each INSERT or UPDATE statement's before and after
row images. Here a whole feed of statements is applied in one set-based job:

* exact repeated change rows count once; keyless inserts get new ids;
* each key's changes are replayed in statement order as a two-state machine
  (present or absent), computed with ordered scans rather than row by row;
* a change applies when its key state allows it and its row passes the
  table's rules; rejected rows change nothing and are reported with a reason;
* the new snapshot, the audit rows (with or without deletes) and the rejects
  all come from the same resolved change table.

A statement carries one op. Its rows are tested against the state that earlier
statements left; if several could apply to one key, only the last does, in the order
of ``CHANGE_ORDER``. The others are neither applied nor rejected.

The state before a change is the last "set" operation of its key (a valid
INSERT leaves the key present, a DELETE leaves it absent; everything else
keeps the state), so it is a "last non-NULL before" scan, as is the row image
before an UPDATE or DELETE.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coop_analytics.functions.units import yield_bushels
from coop_analytics.operators.common import distinct_harvests
from coop_analytics.operators.loads import flag_known
from coop_analytics.operators.scans import DEFAULT_CHUNK_WIDTH, last_before, number_in_order
from coop_analytics.schema import HARVEST_AUDIT_LOG, HARVESTS
from coop_analytics.session import new_output_path
from coop_analytics.sources.sinks import write_table

OPS = ("INSERT", "UPDATE", "DELETE")
REQUIRED = ["field_id", "crop_type_id", "harvest_date", "quantity", "unit_type"]
# Order of keyless inserts when numbering them.
IDENTITY_ORDER = ["statement_id", "field_id", "harvest_date", "crop_type_id", "quantity", "unit_type",
                  "moisture_content", "grade_code", "created_date"]
# Order of the rows of one statement that touch the same harvest.
CHANGE_ORDER = ["op", *IDENTITY_ORDER[1:], "changed_by", "changed_at"]
AUDIT_COLUMNS = HARVEST_AUDIT_LOG.column_names
IDENTITY_COLUMNS = ["statement_id", "harvest_id", "field_id", "crop_type_id", "harvest_date", "quantity",
                    "unit_type"]

# Row images in the audit log: JSON with local date-times at full precision.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
IMAGE_SCHEMA = "array<struct<" + ",".join(f"{c.name}:{c.dtype.simpleString()}" for c in HARVESTS.columns) + ">>"


def is_keyless() -> Column:
    return (F.col("op") == F.lit("INSERT")) & F.col("harvest_id").isNull()


def key_floor(snapshot: DataFrame, changes: DataFrame) -> int:
    """The largest harvest_id in the snapshot and among the feed's keys (0 if none)."""
    both = snapshot.select("harvest_id").unionByName(changes.select("harvest_id"))
    top = both.agg(F.max("harvest_id")).first()[0]
    return 0 if top is None else top


def assign_identity(changes: DataFrame, floor: int) -> DataFrame:
    """Keyless INSERT rows (exact repeats once) numbered ``floor + 1``, ``floor + 2``, ...

    Rows are ordered by statement, then the row's values (NULLs first, text by
    code point); rows equal in all of these are interchangeable.
    """
    keyless = changes.where(is_keyless()).distinct()
    order = [F.col(c).asc_nulls_first() for c in IDENTITY_ORDER]
    numbered = number_in_order(keyless.drop("harvest_id"), order, floor + 1, "harvest_id")
    return numbered.select(*changes.columns)


def image() -> Column:
    """A change's harvest row as a struct in table column order, yield regenerated."""
    made = yield_bushels(F.col("quantity"), F.col("unit_type"))
    return F.struct(*[(made if c.name == "yield_bushels" else F.col(c.name).cast(c.dtype)).alias(c.name)
                      for c in HARVESTS.columns])


def stored_image() -> Column:
    """A stored harvest row as a struct, values as stored."""
    return F.struct(*HARVESTS.column_names)


def row_problem() -> Column:
    """Why the table would refuse the row that an INSERT or UPDATE writes, else NULL.

    ``_field_ok`` and ``_crop_ok`` say whether the row's field and crop are known.
    """
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    writes = F.col("op").isin("INSERT", "UPDATE")
    return (F.when(writes & missing, F.lit("null_column")).when(writes & ~F.col("_field_ok"), F.lit("unknown_field"))
            .when(writes & ~F.col("_crop_ok"), F.lit("unknown_crop")))


@dataclass
class AppliedFeed:
    """A resolved change feed: every distinct change row with its resolved key,
    ``applied`` flag, rejection ``reason`` and row images ``old_image`` /
    ``new_image``; plus the starting snapshot (each key once)."""

    changes: DataFrame
    start: DataFrame

    def snapshot(self, up_to_statement: int | None = None) -> DataFrame:
        """The table after every applied change (or those with statement_id <= ``up_to_statement``)."""
        applied = self.changes.where(F.col("applied"))
        if up_to_statement is not None:
            applied = applied.where(F.col("statement_id") <= F.lit(up_to_statement))
        # A NULL image (a deleted key) has to win over older ones, so it travels inside a struct.
        last = applied.groupBy("harvest_id").agg(F.max_by(F.struct("new_image"), "statement_id").alias("_last"))
        return with_changed_rows(self.start, last.select("harvest_id", F.col("_last.new_image").alias("row")))

    def column_changes(self) -> DataFrame:
        """One row per log entry (deletes included) and column whose value it changed, values as text."""
        pairs = [F.struct(F.lit(c).alias("column_name"), _as_text("old_image", c).alias("old_value"),
                          _as_text("new_image", c).alias("new_value"))
                 for c in HARVESTS.column_names if c != "harvest_id"]
        differing = F.filter(F.array(*pairs), lambda p: ~p.old_value.eqNullSafe(p.new_value))
        return self.changes.where("applied").select(
            "statement_id", "harvest_id", F.col("op").alias("change_type"), "changed_by",
            F.col("changed_at").alias("change_date"), F.explode(differing).alias("_d")).select(
            "statement_id", "harvest_id", "_d.column_name", "change_type", "changed_by", "change_date", "_d.old_value",
            "_d.new_value")

    def audit(self, log_deletes: bool = False) -> DataFrame:
        """Audit rows: applied INSERTs and UPDATEs, and applied DELETEs when
        ``log_deletes``; the original trigger never logged deletes. A statement has
        at most one entry for a harvest."""
        rows = self.changes.where("applied" if log_deletes else "applied AND op <> 'DELETE'")
        return audit_entries(rows.withColumns({"old_value": to_json_image(F.col("old_image")),
                                               "new_value": to_json_image(F.col("new_image"))}))

    def rejects(self) -> DataFrame:
        """Change rows that cannot apply, with the first reason that holds."""
        return self.quarantine().select("statement_id", "harvest_id", "op", "reason")

    def quarantine(self) -> DataFrame:
        """Rejected change rows in full, with their reason, for the quarantine table."""
        return self.changes.where("reason IS NOT NULL").drop("applied", "old_image", "new_image")


def audit_entries(changes: DataFrame) -> DataFrame:
    """Change rows with their old_value and new_value under the log's column names."""
    return changes.select("statement_id", "harvest_id", F.col("op").alias("change_type"), "changed_by",
                          F.col("changed_at").alias("change_date"), "old_value", "new_value")


def with_changed_rows(table: DataFrame, changed: DataFrame) -> DataFrame:
    """``table`` with the keys of ``changed`` (harvest_id, row) replaced, or removed where row is NULL."""
    untouched = table.join(changed.select("harvest_id"), "harvest_id", "left_anti")
    rewritten = changed.where(F.col("row").isNotNull()).select("row.*")
    return untouched.select(*HARVESTS.column_names).unionByName(rewritten.select(*HARVESTS.column_names))


def _as_text(img: str, column: str) -> Column:
    """A value of a row image as text; timestamps always have six decimals."""
    text = F.col(f"{img}.{column}").cast("string")
    if column != "created_date":
        return text
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def to_json_image(img: Column) -> Column:
    """A one-element JSON array holding the image; NULL for an absent side."""
    return F.when(img.isNotNull(), F.to_json(F.array(img), JSON_OPTIONS))


def from_json_image(text: Column) -> Column:
    """The image that :func:`to_json_image` wrote."""
    return F.from_json(text, IMAGE_SCHEMA, JSON_OPTIONS)[0]


def apply_feed(snapshot: DataFrame, changes: DataFrame, fields: DataFrame, crops: DataFrame,
               floor: int | None = None, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> AppliedFeed:
    """Resolve a change feed against a starting snapshot (see module docstring).

    ``floor`` is the id after which keyless inserts are numbered; by default
    the largest key in the snapshot and the feed.
    """
    spark = snapshot.sparkSession
    start = distinct_harvests(snapshot).select(*HARVESTS.column_names)
    feed = changes.distinct()
    m = key_floor(snapshot, feed) if floor is None else floor
    resolved = feed.where(~is_keyless()).unionByName(assign_identity(feed, m))
    resolved = flag_known(resolved, "field_id", fields, "field_id", "_field_ok")
    resolved = flag_known(resolved, "crop_type_id", crops, "crop_type_id", "_crop_ok", dimension=True)
    # Prior images are needed only for keys the feed touches: select those rows
    # of the table first, so only they are deduplicated and joined.
    touched = resolved.where(F.col("harvest_id").isNotNull()).select("harvest_id").distinct()
    start_rows = distinct_harvests(snapshot.join(touched, "harvest_id", "left_semi"))
    resolved = resolved.join(start_rows.select("harvest_id", stored_image().alias("_start_image")), "harvest_id", "left")

    op = F.col("op")
    resolved = resolved.withColumn("_problem", row_problem())
    sound = op.isin(*OPS) & F.col("_problem").isNull()
    last_first = Window.partitionBy("harvest_id", "statement_id").orderBy(
        sound.desc(), *[F.col(c).desc_nulls_last() for c in CHANGE_ORDER])
    resolved = resolved.withColumn("_last", F.coalesce(sound, F.lit(False)) & (F.row_number().over(last_first) == 1))
    # The change table is scanned several times below, each time for other columns: write it once.
    resolved = write_table(resolved, new_output_path(spark, "resolved_changes"))
    # Within a statement the row that counts comes last, so that none sees another's effect.
    sets = F.when(F.col("_last") & (op == "INSERT"), F.lit(True)).when(F.col("_last") & (op == "DELETE"), F.lit(False))
    has_key = F.col("harvest_id").isNotNull()
    scanned = last_before(resolved.where(has_key), "harvest_id", "statement_id", "_last", sets, "_prior_set", chunk_width)
    both = scanned.unionByName(resolved.where(~has_key), allowMissingColumns=True)
    present = F.coalesce(F.col("_prior_set"), F.col("_start_image").isNotNull()) & has_key
    both = both.withColumn("reason", F.when(~op.isin(*OPS) | op.isNull(), F.lit("bad_op"))
                           .when((op == "INSERT") & present, F.lit("key_present"))
                           .when((op != "INSERT") & ~present, F.lit("key_absent"))
                           .otherwise(F.col("_problem")))
    both = both.withColumn("applied", F.col("_last") & F.col("reason").isNull())
    both = both.withColumn("new_image", F.when(F.col("applied") & (op != "DELETE"), image()))
    both = write_table(both, new_output_path(spark, "decided_changes"))

    with_prior = last_before(both.where(has_key), "harvest_id", "statement_id", "_last", F.col("new_image"),
                             "_prior_image", chunk_width)
    full = with_prior.unionByName(both.where(~has_key), allowMissingColumns=True)
    old = F.when(F.col("applied") & (op != "INSERT"), F.coalesce(F.col("_prior_image"), F.col("_start_image")))
    full = full.withColumn("old_image", old)
    keep = [*changes.columns, "applied", "reason", "old_image", "new_image"]
    return AppliedFeed(write_table(full.select(*keep), new_output_path(spark, "applied_changes")), start)


def compact_audit(audit_log: DataFrame, up_to_statement: int) -> DataFrame:
    """The log with only the last entry of each harvest up to a statement, and all later entries."""
    old = audit_log.where(F.col("statement_id") <= F.lit(up_to_statement))
    last = old.groupBy("harvest_id").agg(F.max_by(F.struct(*audit_log.columns), "statement_id").alias("_last"))
    return last.select("_last.*").unionByName(audit_log.where(F.col("statement_id") > F.lit(up_to_statement)))


def replay_audit(start: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Rebuild the table from the starting snapshot and a full audit log
    (deletes included) alone: each key's last entry decides its row."""
    last = audit_log.groupBy("harvest_id").agg(F.max_by(F.struct("new_value"), "statement_id").alias("_last"))
    return with_changed_rows(distinct_harvests(start), last.select("harvest_id", from_json_image(F.col("_last.new_value")).alias("row")))
