import pyarrow as pa
import pytest

from gravida.analyses.glucose import gdm_counts, hba1c_progression
from gravida.sources import tables
from gravida.sources.schemas import SchemaMismatchError
from gravida.sources.store import get_output_table
from tests.support import Study, rows


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ("participant_id long, previous_gdm int", "info is missing"),
        (
            "participant_id int, previous_gdm int, info string",
            "is int instead of bigint",
        ),
        (
            "participant_id long, previous_gdm int, info string, x int",
            "x is unexpected",
        ),
    ],
)
def test_schema_validation_error_describes_mismatch(spark, tmp_path, schema, complaint):
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/screening.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        tables.read_validated_table(spark, str(tmp_path), "screening")


@pytest.mark.parametrize("analysis", [gdm_counts, hba1c_progression])
def test_standalone_analysis_fails_on_missing_column(spark, study, analysis):
    study.replace("glucose_tests", pa.table({"participant_id": [1], "gdm": [1]}))
    with pytest.raises(SchemaMismatchError, match="diagnosed_gdm is missing"):
        analysis(spark, study.path)


def test_reads_from_path_containing_comma(spark, tmp_path):
    study = Study(tmp_path / "north, south").add_rows(
        "glucose_tests", "diagnosed_gdm", (1, 1)
    )
    assert hba1c_progression(spark, study.path).count() == 1
    source_df = tables.read_table(spark, study.path, "glucose_tests")
    get_output_table(spark, study.path, "glucose_tests").replace(
        source_df.union(source_df)
    )
    assert hba1c_progression(spark, study.path).count() == 2


def test_stable_row_ids_are_unique_for_duplicates_and_deterministic(spark, study):
    for _ in range(2):
        study.add("screening", [{"participant_id": 1}] * 50)
    ids_df = tables.read_table(spark, study.path, "screening").select(
        tables.stable_row_id()
    )
    assert len(set(rows(ids_df))) == 100
    assert rows(ids_df) == rows(ids_df.coalesce(1))


def test_fingerprint_tracks_only_files_of_listed_tables(spark, study):
    def compute_fingerprint():
        return tables.fingerprint_tables(spark, study.path, ["screening", "biomarkers"])

    initial_fingerprint = compute_fingerprint()
    study.add("demographics", [])
    assert compute_fingerprint() == initial_fingerprint
    study.add("screening", [])
    assert compute_fingerprint() != initial_fingerprint


def test_stored_table_is_read_from_all_folders_of_current_version(
    spark, study, output_dir
):
    study.add_rows("screening", "", (1,))
    source_df = tables.read_table(spark, study.path, "screening")
    stored_table = get_output_table(spark, output_dir, "screening")
    stored_table.replace(source_df)
    with stored_table.new_version() as version:
        for participant_id in (2, 3):
            version.append(source_df.replace(1, participant_id))

    def read_ids(data_dir):
        return rows(
            tables.read_validated_table(spark, data_dir, "screening"), "participant_id"
        )

    assert read_ids([output_dir, study.path]) == [(2,), (3,)]
    assert read_ids([study.path, output_dir]) == [(1,)]
    with pytest.raises(FileNotFoundError, match="biomarkers"):
        tables.read_table(spark, output_dir, "biomarkers")
