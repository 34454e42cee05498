"""Test all demographics writers, interleaved in different orders, against a reference model."""

import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from gravida.analyses.cohort import bmi_categories
from gravida.analyses.recorded_changes import medication_trail
from gravida.maintenance import (
    backfills,
    backups,
    cascade,
    changes,
    incremental,
    migration,
)
from gravida.maintenance.audited import (
    AUDIT_LOG,
    AuditedDemographicsTable,
    AuditLogMismatchError,
    replay_demographics,
)
from gravida.maintenance.statements import (
    AddColumn,
    Delete,
    Enrol,
    Merge,
    Update,
    run_script,
)
from gravida.plans.refresh import study_tables_refresh
from gravida.sources.files import Folder
from gravida.sources.schemas import CHANGE_FEED
from gravida.sources.store import QUARANTINE, get_output_table
from gravida.sources.tables import read_table
from tests.support import make_change, rows

BMI_COLUMN = "bmi_kgm2_v1"


class BmiReferenceModel:
    """In-memory model of each participant's BMI that applies changes row by row."""

    def __init__(self, table):
        self.table, self.log = dict(table), []
        self.done = set()
        self.positions = {}
        self.merged_up_to = None
        self.ids = {*table}

    def merge(self, feed):
        valid_changes = {
            c["change_id"]: c for c in feed if c["participant_id"] and c["op"] != "?"
        }
        for change_id in sorted(valid_changes.keys() - self.done):
            key = valid_changes[change_id]["participant_id"]
            op = valid_changes[change_id]["op"]
            self.log.append((change_id, key, op))
            self.done.add(change_id)
            self.merged_up_to = max(self.merged_up_to or 0, change_id)
            if change_id > self.positions.get(key, 0):
                self.positions[key] = change_id
                self.table.pop(key, None)
                if op != "DELETE":
                    self.table[key] = valid_changes[change_id]["new_row"][BMI_COLUMN]

    def enrol(self, feed):
        self.ids |= {c["participant_id"] or 0 for c in feed}
        requests = {
            c["change_id"]: c
            for c in feed
            if c["op"] == "INSERT" and not c["participant_id"]
        }
        for change_id in sorted(requests.keys() - self.done):
            self.ids.add(key := max(self.ids) + 1)
            self.table[key] = requests[change_id]["new_row"][BMI_COLUMN]
            self.log.append((change_id, key, "INSERT"))
            self.done.add(change_id)

    def delete(self, _):
        for key in sorted(key for key in self.table if key % 3 == 0):
            del self.table[key]
            self.positions[key] = self.merged_up_to or 0
            self.log.append((None, key, "DELETE"))

    def update(self, _):
        for key in sorted(key for key in self.table if key % 2 == 0):
            self.table[key] += 0.5
            self.log.append((None, key, "UPDATE"))

    def backfill(self, _):
        """Do nothing, since backfilling a derived column does not affect BMI."""

    load = refresh = merge


def make_script_writer(statement):
    return lambda spark, input_dirs, **options: run_script(
        spark, input_dirs, [statement], **options
    )


WRITERS = {
    "merge": changes.demographics_merge_changes,
    "load": lambda *args, **kwargs: incremental.demographics_incremental_load(
        *args, **kwargs, cuts=()
    ),
    "refresh": study_tables_refresh,
    "enrol": changes.enrol_with_serial_ids,
    "delete": make_script_writer(Delete("participant_id % 3 = 0")),
    "update": make_script_writer(
        Update({BMI_COLUMN: f"{BMI_COLUMN} + 0.5"}, "participant_id % 2 = 0")
    ),
    "backfill": backfills.high_risk_backfill,
}


@pytest.fixture
def table(spark, output_dir):
    return get_output_table(spark, output_dir, "demographics")


def make_bmi_change(change_id, key, op="UPDATE", **values):
    return make_change(
        change_id, key, op, new_row={BMI_COLUMN: float(change_id), **values}
    )


# A "+" prefix appends a batch of late, new and duplicate changes to the feed before the writer runs.
@pytest.mark.parametrize(
    ("in_place", "order"),
    [
        (False, "+enrol merge enrol delete update backfill +load enrol +refresh"),
        (True, "delete +load delete merge +enrol update delete +merge enrol"),
    ],
)
def test_interleaved_writers_match_reference_model(
    spark, study, output_dir, table, in_place, order
):
    rng = random.Random(order)
    keys = [None] * 6 + [*range(1, 16)]
    ops = ["INSERT", "INSERT", "UPDATE", "DELETE", "?"]
    all_changes = [
        make_bmi_change(n, rng.choice(keys), rng.choice(ops)) for n in range(1, 60)
    ]
    model, feed, snapshots = (
        BmiReferenceModel({key: 20.0 for key in range(1, 10)}),
        [],
        [],
    )
    study.add_rows("demographics", BMI_COLUMN, *model.table.items())
    input_dirs = [output_dir, study.path] if in_place else study.path

    for writer in order.split():
        if writer.startswith("+"):
            study.add(CHANGE_FEED, batch := rng.choices(all_changes, k=25))
            feed += batch
        WRITERS[writer.lstrip("+")](spark, input_dirs, output_dir=output_dir)
        getattr(model, writer.lstrip("+"))(feed)
        snapshots.append(sorted(model.table.items()))
        assert (
            rows(table.read(), f"participant_id {BMI_COLUMN}") == snapshots[-1]
        ), writer

    audit_rows = rows(table.read(AUDIT_LOG), "log_id change_id participant_id op")
    assert audit_rows == [(log_id, *entry) for log_id, entry in enumerate(model.log, 1)]
    quarantined_ids = [
        change_id for (change_id,) in rows(table.read(QUARANTINE), "change_id")
    ]
    assert quarantined_ids == sorted({c["change_id"] for c in feed} - model.done)
    for step, snapshot in [(4, snapshots[3]), (None, snapshots[-1])]:
        replayed_df = replay_demographics(
            spark, study.path, output_dir=output_dir, step=step
        )
        assert rows(replayed_df, f"participant_id {BMI_COLUMN}") == snapshot


def test_only_change_newer_than_delete_reinserts_row(spark, study, output_dir, table):
    study.add(
        CHANGE_FEED,
        [make_bmi_change(1, 3), make_bmi_change(2, 6), make_bmi_change(10, 1)],
    )
    steps = [
        Merge(read_table(spark, study.path, CHANGE_FEED)),
        Delete("participant_id > 1"),
    ]
    run_script(spark, study.path, steps, output_dir=output_dir)
    study.add(CHANGE_FEED, [make_bmi_change(5, 3), make_bmi_change(11, 6, "INSERT")])
    merged_df = changes.demographics_merge_changes(
        spark, study.path, output_dir=output_dir
    )

    assert rows(merged_df, "participant_id last_change_id") == [(1, 10), (6, 11)]
    assert table.current().facts == {
        "logged_count": 2,
        "refused_count": 0,
        "stale_count": 1,
    }


def test_interrupted_script_resumes_after_last_committed_step(
    spark, study, output_dir, table, monkeypatch
):
    def run():
        return run_script(
            spark, study.path, steps, output_dir=output_dir, name="monthly"
        )

    def interrupt_third_commit(folder, name, text):
        if name.endswith("3.json"):
            raise InterruptedError
        original_add_text(folder, name, text)

    study.add_rows("demographics", BMI_COLUMN, (1, 8.0)).add(
        CHANGE_FEED, [make_bmi_change(4, None, "INSERT")]
    )
    halve_bmi = Update({BMI_COLUMN: f"{BMI_COLUMN} / 2"})
    original_add_text = Folder.add_text
    steps = [halve_bmi, Enrol(read_table(spark, study.path, CHANGE_FEED)), halve_bmi]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "add_text", interrupt_third_commit)
        run()
    assert (rows(table.read(), BMI_COLUMN), table.read(AUDIT_LOG).count()) == (
        [(4.0,), (4.0,)],
        2,
    )

    assert [result.matched_rows for result in run()] == [1, 1, 2]
    assert rows(table.read(), BMI_COLUMN) == [(2.0,), (2.0,)]
    assert rows(table.read(AUDIT_LOG), "log_id step_number") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]


def test_subsequent_batch_requires_only_change_feed(spark, study, output_dir, tmp_path):
    study.add_rows("demographics", "", (1,)).add(CHANGE_FEED, [make_bmi_change(1, 2)])
    backfills.high_risk_backfill(spark, study.path, output_dir=output_dir)
    read_table(spark, study.path, CHANGE_FEED).write.parquet(
        f"{tmp_path}/{CHANGE_FEED}.parquet"
    )
    merged_df = changes.demographics_merge_changes(
        spark, tmp_path, output_dir=output_dir
    )
    assert rows(merged_df, "participant_id") == [(1,), (2,)]


def test_stale_writer_fails_on_commit_conflict(spark, study, output_dir, table):
    study.add_rows("demographics", "", (1,))
    stale_writer = AuditedDemographicsTable(spark, study.path, output_dir)
    run_script(spark, study.path, [Delete("true")], output_dir=output_dir)
    with pytest.raises(FileExistsError), stale_writer.step("backfill"):
        stale_writer.write(stale_writer.rows)
    assert rows(table.read()) == []


def test_ingests_and_cascades_are_audited_and_replay_detects_unaudited_edit(
    spark, study, output_dir, table
):
    study.add_rows("demographics", "", (1,), (2,)).add(
        CHANGE_FEED, [make_change(1, 2, "DELETE")]
    )
    backfills.high_risk_backfill(spark, study.path, output_dir=output_dir)
    study.add_rows("demographics", "", (3,))
    cascade.cohort_delete_cascade(spark, study.path, output_dir=output_dir)
    assert rows(table.read(AUDIT_LOG), "log_id writer participant_id op") == [
        (1, "delivery", 3, "INSERT"),
        (2, "cascade", 2, "DELETE"),
    ]
    table.replace(table.read().filter("participant_id = 1"))
    with pytest.raises(AuditLogMismatchError):
        replay_demographics(spark, study.path, output_dir=output_dir)


def test_replay_detects_unaudited_update_in_logged_and_unlogged_rows(
    spark, study, output_dir, table
):
    study.add_rows(
        "demographics",
        f"{BMI_COLUMN} medications",
        (1, 20.0, "Iron"),
        (2, 30.0, "Zinc"),
    )
    run_script(
        spark,
        study.path,
        [Update({BMI_COLUMN: "21"}, f"{BMI_COLUMN} = 20")],
        output_dir=output_dir,
    )
    audited_df = table.read()
    for medication in ("Iron", "Zinc"):
        table.replace(audited_df.replace(medication, None))
        with pytest.raises(AuditLogMismatchError):
            replay_demographics(spark, study.path, output_dir=output_dir)


def test_writes_succeed_after_migration_and_restore_rolls_back(
    spark, study, output_dir, table
):
    participants = [(1, 24.996, "Iron"), (2, 31.0, None), (3, 18.0, "")]
    study.add_rows("demographics", f"{BMI_COLUMN} medications", *participants)
    late_update = make_change(
        1, 2, "UPDATE", new_row={BMI_COLUMN: 17.005, "medications": "Zinc"}
    )
    study.add(CHANGE_FEED, [late_update, make_bmi_change(40, None, "INSERT")])
    input_dirs = [output_dir, study.path]
    feed_df = read_table(spark, study.path, CHANGE_FEED)
    migration.demographics_schema_migration(spark, study.path, output_dir=output_dir)
    steps = [
        AddColumn("note", "string"),
        Update({"note": "'seen'"}),
        Merge(feed_df),
        Enrol(feed_df),
    ]
    run_script(spark, study.path, steps, output_dir=output_dir)

    assert dict(table.read().dtypes)[BMI_COLUMN] == "decimal(10,2)"
    assert rows(table.read().selectExpr(f"string({BMI_COLUMN})", "note")) == [
        ("17.01", "seen"),
        ("18.00", "seen"),
        ("25.00", "seen"),
        ("40.00", None),
    ]
    expected_categories = [("Obese", 1), ("Overweight", 1), ("Underweight", 2)]
    assert rows(bmi_categories(spark, input_dirs)) == expected_categories
    replay_demographics(spark, study.path, output_dir=output_dir)
    with pytest.raises(AnalysisException, match="medications"):
        medication_trail(spark, input_dirs)

    backup_table = get_output_table(spark, output_dir, backups.BACKUP)
    backup_version = backup_table.current()
    # Intentionally corrupt the table's data files.
    for file in Path(output_dir, "demographics").glob("rows-*/part-*"):
        file.write_bytes(b"not parquet")
    restored_df = backups.restore_demographics(spark, [], output_dir=output_dir)
    source_df = read_table(spark, study.path, "demographics")
    assert (restored_df.dtypes, rows(restored_df)) == (
        source_df.dtypes,
        rows(source_df),
    )
    assert backup_table.current() == backup_version
    assert rows(replay_demographics(spark, study.path, output_dir=output_dir)) == rows(
        source_df
    )
