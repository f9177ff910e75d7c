"""Field-wise merge of change rows into a keyed table.

A change row sets only the fields it carries (explicit nulls included). For each
key and field, the change with the greatest order (landed_at, file_path, position)
wins. The merged table keeps, per field, the order of the change that last set
it (``_field_versions``), so a late-arriving older document never overwrites a
newer value and re-applying a document changes nothing: the result does not
depend on how documents are split into batches.

Plan shape: one aggregation of the changes by key (partial aggregation runs
map-side, so repeated documents for a hot key collapse before the shuffle) and
one full outer join with the stored table on the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS = "_field_versions"
ORDER_TYPE = T.StructType([
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("pos", T.LongType()),
])


def change_order(landed_at: Column, file_path: Column, pos: Column | None = None) -> Column:
    """The apply order of a change: time, then path, then position in the document."""
    p = F.lit(0).cast("bigint") if pos is None else pos.cast("bigint")
    return F.struct(landed_at.cast("timestamp").alias("landed_at"), file_path.cast("string").alias("file_path"),
                    p.alias("pos"))


def versions_type(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f, ORDER_TYPE) for f in fields])


def with_versions(stored: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add an empty version column to a table that has none (stored rows lose to
    any change)."""
    if VERSIONS in stored.columns:
        return stored
    return stored.withColumn(VERSIONS, F.lit(None).cast(versions_type(fields)))


def merge_changes(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    fields: Sequence[str],
    order: Column,
    present: str = "fields_present",
    forced: dict[str, Column] | None = None,
    stamp: tuple[str, Column] | None = None,
    respect_versions: bool = True,
    concerned: DataFrame | None = None,
) -> DataFrame:
    """Merge ``changes`` into ``stored`` by ``key``.

    ``fields`` are set when their name is in the change's ``present`` array;
    ``forced`` fields are set by every change (with the given value). ``stamp``
    names a column set to a fixed value on every touched row. With
    ``respect_versions=False`` changes always win over stored values (a plain
    overwrite); the best change per key is still chosen by ``order``.
    ``concerned``, a small stored table, names in its column ``key[0]`` all values that
    changes may have there; stored rows with others then stay out of the join and its shuffle.
    Returns the merged table with the stored table's columns plus ``_field_versions``.
    """
    forced = forced or {}
    all_fields = list(fields) + [f for f in forced if f not in fields]
    base = with_versions(stored, all_fields)
    others = None
    if concerned is not None:
        base, others = (base.join(concerned.select(key[0]), key[0], how) for how in ("left_semi", "left_anti"))
    ch = changes.select(
        *[F.col(k) for k in key],
        order.alias("_ord"),
        *[F.col(f).alias("_v_" + f) for f in fields],
        *[expr.alias("_v_" + f) for f, expr in forced.items() if f not in fields],
        F.col(present).alias("_present") if fields else F.array().cast("array<string>").alias("_present"),
    )
    aggs = []
    for f in all_fields:
        is_set = F.lit(True) if f in forced and f not in fields else F.array_contains("_present", f)
        aggs.append(F.max_by(F.struct(F.col("_v_" + f).alias("v"), F.col("_ord").alias("o")),
                             F.when(is_set, F.col("_ord"))).alias("_c_" + f))
    best = ch.groupBy(*key).agg(*aggs).withColumn("_touched", F.lit(True))

    joined = base.join(best, list(key), "full_outer")
    out_cols = []
    version_cols = {}
    stored_versions = F.col(VERSIONS)
    stored_fields = [c for c in stored.columns if c != VERSIONS]
    for c in stored_fields:
        if c in key:
            out_cols.append(F.col(c))
            continue
        if c in all_fields:
            cand = F.col("_c_" + c)
            old_ver = stored_versions[c]
            if respect_versions:
                wins = cand.isNotNull() & (old_ver.isNull() | (cand["o"] > old_ver))
            else:
                wins = cand.isNotNull()
            typ = stored.schema[c].dataType
            out_cols.append(F.when(wins, cand["v"].cast(typ)).otherwise(F.col(c)).alias(c))
            version_cols[c] = F.when(wins, cand["o"]).otherwise(old_ver).alias(c)
        elif stamp is not None and c == stamp[0]:
            out_cols.append(F.when(F.col("_touched"), stamp[1]).otherwise(F.col(c)).cast(
                stored.schema[c].dataType).alias(c))
        else:
            out_cols.append(F.col(c))
    for f in all_fields:
        if f not in stored_fields:
            raise ValueError(f"change field {f} is not a column of the stored table")
    versions = F.struct(*[version_cols[f] for f in all_fields]).cast(versions_type(all_fields))
    merged = joined.select(*out_cols, versions.alias(VERSIONS))
    if others is None:
        return merged
    unchanged = F.struct(*[stored_versions[f] for f in all_fields]).cast(versions_type(all_fields))
    return merged.unionByName(others.select(*stored_fields, unchanged.alias(VERSIONS)))


def without_versions(df: DataFrame) -> DataFrame:
    return df.drop(VERSIONS) if VERSIONS in df.columns else df
