"""Grouped measures over visits, directly or through lookup tables.

Breakdowns by a lookup attribute (department name, patient region, ...) are
computed by aggregating visits per foreign key first, then joining the small
per-key result to the lookup and re-aggregating by the attribute.  Every
measure used that way is additive (a count or a sum), so merging partial
results is exact and equals grouping the joined visit rows, NULL and
unmatched keys included: they fall into the attribute's NULL group.

Why: the visit rows are never shuffled for a join, a hot key (one provider
with a large share of visits, the NULL key) collapses map-side to one row per
task, and a lookup that grows with the data (patients) is joined to one row
per key instead of to every visit.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import bands
from carepulse.functions import measures as M
from carepulse.sources.warehouse import Warehouse

# Additive partial aggregates over visit rows, by name.
PARTIALS: dict[str, callable] = {
    "visits": lambda: F.count(F.lit(1)),
    "billed": lambda: F.sum(M.visit_cost()),
    "costed": lambda: F.count(M.visit_cost()),
    "score_sum": lambda: F.sum(F.col("satisfaction_score").cast("long")),
    "scored": lambda: F.count("satisfaction_score"),
    "emergencies": lambda: M.count_if(M.flag_is("emergency_visit", "Yes")),
    "pending": lambda: M.count_if(M.flag_is("payment_status", "Pending")),
    "coverage_cents": lambda: F.sum((F.col("insurance_coverage") * 100).cast("long")),
    "covered": lambda: F.count("insurance_coverage"),
}


# Partials that are counts: zero, not NULL, over no rows.
COUNTS = {"visits", "costed", "scored", "emergencies", "pending", "covered"}


@dataclass(frozen=True)
class Output:
    """A result column computed from merged partial aggregates."""

    needs: tuple[str, ...]
    expr: callable

    def column(self, name: str) -> Column:
        return self.expr().alias(name)


OUTPUTS: dict[str, Output] = {
    "total_visits": Output(("visits",), lambda: F.col("visits")),
    "visit_count": Output(("visits",), lambda: F.col("visits")),
    "total_billed": Output(("billed",), lambda: F.col("billed")),
    "avg_satisfaction": Output(("score_sum", "scored"), lambda: M.mean("score_sum", "scored")),
    "avg_sat": Output(("score_sum", "scored"), lambda: M.mean("score_sum", "scored")),
    "avg_visit_cost": Output(("billed", "costed"), lambda: M.int_mean("billed", "costed")),
    "emergency_pct": Output(("emergencies", "visits"), lambda: M.percent("emergencies", "visits", 1)),
    "avg_coverage": Output(
        ("coverage_cents", "covered"), lambda: M.truncated_decimal_mean("coverage_cents", "covered", 2, 6)
    ),
}


def _partials(outputs: Iterable[str]) -> list[str]:
    names: list[str] = []
    for out in outputs:
        for need in OUTPUTS[out].needs:
            if need not in names:
                names.append(need)
    return names


def finish(df: DataFrame, keys: Sequence[str], outputs: Sequence[str]) -> DataFrame:
    """Result columns from merged partial aggregates."""
    return df.select(*keys, *[OUTPUTS[o].column(o) for o in outputs])


# Single grouping keys whose partials can be computed once for many analyses:
# the foreign keys, recorded visit values, and derived keys by name.
SHARED_KEYS: dict[str, callable] = {
    "department_id": lambda: F.col("department_id"),
    "diagnosis_id": lambda: F.col("diagnosis_id"),
    "procedure_id": lambda: F.col("procedure_id"),
    "insurance_id": lambda: F.col("insurance_id"),
    "provider_id": lambda: F.col("provider_id"),
    "patient_id": lambda: F.col("patient_id"),
    "service_type": lambda: F.col("service_type"),
    "referral_source": lambda: F.col("referral_source"),
    "payment_status": lambda: F.col("payment_status"),
    "cost_band": lambda: bands.cost_band(M.visit_cost()),
    "visit_month": lambda: M.first_of_month("date_of_visit"),
    "month_no": lambda: F.month("date_of_visit"),
}


def shared_partials(visits: DataFrame, keys: Sequence[str] = tuple(SHARED_KEYS)) -> DataFrame:
    """Every partial aggregate of visits for each single key in ``keys``, from one scan.

    Grouping sets expand each visit once per key and combine map-side, so a
    batch of analyses reads the visit table once instead of once per
    analysis.  ``_set`` names the key a row belongs to.
    """
    rows = visits.withColumns({k: SHARED_KEYS[k]() for k in keys})
    flags = [F.grouping(k).alias(f"_g_{k}") for k in keys]
    grouped = rows.groupingSets([[k] for k in keys], *keys).agg(*[PARTIALS[p]().alias(p) for p in PARTIALS], *flags)
    label = None
    for k in keys:
        label = F.when(F.col(f"_g_{k}") == 0, k) if label is None else label.when(F.col(f"_g_{k}") == 0, k)
    return grouped.withColumn("_set", label).drop(*[f"_g_{k}" for k in keys])


def split_shared(table: DataFrame, keys: Sequence[str] = tuple(SHARED_KEYS)) -> dict[str, DataFrame]:
    """Per-key partial tables from a stored ``shared_partials`` result."""
    return {k: table.where(F.col("_set") == k).select(k, *PARTIALS) for k in keys}


def _source(data: DataFrame | Warehouse) -> tuple[DataFrame, Mapping[str, DataFrame]]:
    if isinstance(data, Warehouse):
        return data.visits, data.visit_partials or {}
    return data, {}


def _same_key(key: str, derived: dict[str, Column] | None) -> bool:
    """True when the requested key is defined exactly as the shared one."""
    if not derived:
        return key not in derived_names()
    return set(derived) == {key} and str(derived[key]) == str(SHARED_KEYS[key]())


def derived_names() -> set[str]:
    """Shared keys that are expressions rather than plain visit columns."""
    return {"cost_band", "visit_month", "month_no"}


def partials_by(
    data: DataFrame | Warehouse,
    keys: Sequence[str],
    outputs: Sequence[str],
    derived: dict[str, Column] | None = None,
) -> DataFrame:
    """Partial aggregates of visits grouped by visit columns (or ``derived`` ones).

    Given a ``Warehouse`` with shared partials for the single key asked for,
    they are read instead of scanning the visits again.
    """
    visits, shared = _source(data)
    parts = _partials(outputs)
    if len(keys) == 1 and keys[0] in shared and _same_key(keys[0], derived):
        return shared[keys[0]].select(keys[0], *parts)
    rows = visits.withColumns(derived) if derived else visits
    return rows.groupBy(*keys).agg(*[PARTIALS[p]().alias(p) for p in parts])


def with_patients(sums: DataFrame, visits: DataFrame, key: str, name: str) -> DataFrame:
    """``sums``, one row per ``key``, with the distinct patients among the key's ``visits`` as ``name``.

    Patients are counted by their ids alone: counted beside the sums, each
    patient of a key would carry all of them into the memory of the tasks.
    """
    pairs = visits.select(F.col(key).alias("_seen_by"), "patient_id").distinct()
    patients = pairs.groupBy("_seen_by").agg(F.count("patient_id").alias(name))
    return sums.join(patients, F.col(key).eqNullSafe(F.col("_seen_by"))).drop("_seen_by")


def regroup(
    partial: DataFrame, keys: Sequence[str], outputs: Sequence[str], derived: dict[str, Column] | None = None
) -> DataFrame:
    """Merge partial aggregates into coarser groups; exact because every partial is additive."""
    rows = partial.withColumns(derived) if derived else partial
    return rows.groupBy(*keys).agg(*[F.sum(p).alias(p) for p in _partials(outputs)])


def measure_by(
    data: DataFrame | Warehouse,
    keys: Sequence[str],
    outputs: Sequence[str],
    derived: dict[str, Column] | None = None,
) -> DataFrame:
    """Group visits by visit columns (or ``derived`` ones) and compute the named outputs."""
    return finish(partials_by(data, keys, outputs, derived), list(keys), outputs)


def measure_all(data: DataFrame | Warehouse, outputs: Sequence[str]) -> DataFrame:
    """One row of outputs over all visits (summed from shared per-key partials when attached)."""
    visits, shared = _source(data)
    parts = _partials(outputs)
    if shared:
        any_key = next(iter(shared.values()))
        return finish(any_key.agg(*[F.sum(p).alias(p) for p in parts]).select(
            *[F.coalesce(F.col(p), F.lit(0)).alias(p) if p in COUNTS else F.col(p) for p in parts]
        ), [], outputs)
    return finish(visits.agg(*[PARTIALS[p]().alias(p) for p in parts]), [], outputs)


@dataclass(frozen=True)
class Hop:
    """Join rows keyed by ``key`` to ``lookup`` and carry its ``carry`` columns onward.

    ``unmatched`` gives the carried values for keys with no lookup row (by
    default NULL, the attribute's NULL group).
    """

    key: str
    lookup: DataFrame
    carry: tuple[str, ...]
    lookup_key: str | None = None
    unmatched: dict[str, Column] | None = None

    def side(self) -> DataFrame:
        lk = self.lookup_key or self.key
        matched = [F.lit(True).alias("_matched")] if self.unmatched else []
        return self.lookup.select(F.col(lk).alias(self.key), *self.carry, *matched)

    def joined(self, rows: DataFrame) -> DataFrame:
        out = rows.join(self.side(), on=self.key, how="left")
        if not self.unmatched:
            return out
        filled = {c: F.when(F.col("_matched"), F.col(c)).otherwise(v) for c, v in self.unmatched.items()}
        return out.withColumns(filled).drop("_matched")


def partials_through(data: DataFrame | Warehouse, hops: Sequence[Hop], outputs: Sequence[str]) -> DataFrame:
    """Partial aggregates of visits grouped by attributes reached through lookup joins.

    ``hops[0].key`` is a visit column; each hop's ``carry`` columns key the
    next hop, and the last hop's ``carry`` columns are the result's groups.
    Lookup keys are expected to be unique; duplicates multiply partial rows
    exactly as a left join would multiply visit rows.
    """
    rows = partials_by(data, [hops[0].key], outputs)
    for hop in hops:
        rows = regroup(hop.joined(rows), list(hop.carry), outputs)
    return rows


def measure_through(data: DataFrame | Warehouse, hops: Sequence[Hop], outputs: Sequence[str]) -> DataFrame:
    """Visit measures per attribute reached through one or more lookup joins."""
    return finish(partials_through(data, hops, outputs), list(hops[-1].carry), outputs)
