"""Changes of listed subjects on made-up runs, and replayed on the staged rows of the test tables."""

from __future__ import annotations

from listwarden.operators.changes import COMPARED_FIELDS, subject_changes
from listwarden.operators.merge import latest_in_run, run_order
from listwarden.schemas import RUN_REPORT
from listwarden.sources.tables import read_table

from .conftest import data_dir
from .test_merge import STAGED


def row(run, seq, origin, name, aliases=(), active=True, source="UN"):
    return (run, seq, f"id{seq}", source, "PERSONA_NATURAL", name, None, aliases and list(aliases), None, [], None, None, None, None,
            active, run, origin, f"h{seq}")


def test_changes_by_field(spark):
    staged = spark.createDataFrame([
        row("r1", 1, "1", "OLD"), row("r1", 2, "1", "A", ["X", None]), row("r1", 3, "2", "B", None), row("r1", 4, " ", "C"), row("r1", 5, None, "C"),
        row("r0", 6, "2", "B", []),                                   # without a report: comes first
        row("r2", 7, "9", "Z"), row("r3", 8, "1", "A", [None, "X"], False), row("r3", 9, " ", "D"), row("r3", 10, "1", "E", source="EU"),
    ], STAGED)
    reports = spark.createDataFrame([(r, None, t, None, "SUCCESS", None, None, None, None) for r, t in
                                     (("r3", "2026-03-01T00:00:00Z"), ("r1", "2026-01-01T00:00:00"), ("r2", "2026-02-01T00:00:00"))], RUN_REPORT)
    got = {(r.fuente, r.origen_id, r.run_id, r.field): (r.old_value, r.new_value) for r in subject_changes(staged, reports).collect()}
    assert got == {("UN", "2", "r1", "aliases"): ([], None), ("UN", "1", "r3", "aliases"): (["X", None], [None, "X"]),
                   ("UN", "1", "r3", "activo"): (["true"], ["false"])}
    assert subject_changes(staged.limit(0), reports).count() == 0


def test_changes_lead_from_the_first_version_to_the_last(spark):
    staged, reports = (read_table(spark, data_dir("sf0.001"), t) for t in ("staged_rows", "run_reports"))
    order = {r.run_id: r.run_rank for r in run_order(staged, reports).collect()}

    def fields(r):
        return {f: r[f] if r[f] is None or f in ("aliases", "nacionalidad") else [str(r[f]).lower() if f == "activo" else r[f]]
                for f in COMPARED_FIELDS}

    first, last = {}, {}
    for r in sorted(latest_in_run(staged.where("trim(origen_id) <> ''"), ["fuente", "origen_id"]).collect(), key=lambda r: order[r.run_id]):
        first.setdefault((r.fuente, r.origen_id), fields(r))
        last[r.fuente, r.origen_id] = fields(r)
    changes = sorted(subject_changes(staged, reports).collect(), key=lambda c: order[c.run_id])
    assert changes
    for c in changes:
        state = first[c.fuente, c.origen_id]
        assert state[c.field] == c.old_value != c.new_value
        state[c.field] = c.new_value
    assert first == last
