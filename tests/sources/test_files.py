from pathlib import Path
from unittest.mock import Mock

import pytest

from gravida.session import map_concurrently
from gravida.sources.files import Folder, create_scratch_folder
from gravida.sources.scratch import stored, materialize_with_cleanup


def test_add_text_creates_files_without_overwriting(spark, output_dir):
    folder = Folder(spark, output_dir)
    assert (folder.names("*"), folder.last_name("*")) == ([], None)

    for name in ("2.txt", "3.txt", "1.txt"):
        folder.add_text(name, f"größe {name}")
    with pytest.raises(FileExistsError):
        folder.add_text("2.txt", "other")

    assert folder.names("*.txt") == ["1.txt", "2.txt", "3.txt"]
    assert folder.last_name("*.txt") == "3.txt"
    assert folder.read_text("2.txt") == "größe 2.txt"


def test_temporary_folder_is_deleted_when_spark_stops(spark, tmp_path):
    mock_context = Mock()
    original_stop = mock_context.stop
    Folder(
        spark, Folder(spark, str(tmp_path)).new_temporary_folder(mock_context)
    ).add_text("copy", "")
    (tmp_path / "other").touch()
    mock_context.stop()
    assert original_stop.called and [path.name for path in tmp_path.iterdir()] == [
        "other"
    ]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert checkpoint_dir.rstrip("/") in first


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_materialize_with_cleanup_deletes_only_intermediate_tables(spark):
    existing_df = stored(spark.range(3))
    intermediate_files = []

    def build():
        intermediate_dfs = map_concurrently(spark, stored, [existing_df, existing_df])
        intermediate_files.extend(
            file for df in intermediate_dfs for file in df.inputFiles()
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    result_df = materialize_with_cleanup(build)
    assert (result_df.count(), existing_df.count()) == (6, 3)
    assert intermediate_files and not any(
        Path(file.removeprefix("file:")).exists() for file in intermediate_files
    )
