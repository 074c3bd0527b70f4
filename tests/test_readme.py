"""Test that the README lists every job and that its examples run as written."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tidewell.__main__ import jobs


@pytest.fixture
def readme() -> str:
    return (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed(readme):
    assert [name for name in jobs() if f"`{name}`" not in readme] == []


def test_python_examples_run(spark, readme, sample_dir, tmp_path):
    for file in pq.read_table(f"{sample_dir}/feed_files.parquet").to_pylist():
        inbox = f"inbox/{file['feed']}/{file['station_code']}"
        folder = tmp_path / {"drifting_buoy": "drifters", "groundwater": "wells"}.get(
            file["feed"], inbox
        )
        folder.mkdir(parents=True, exist_ok=True)
        (folder / file["file_name"]).write_bytes(file["content"] or b"")
    shutil.copy(f"{sample_dir}/stations.parquet", tmp_path)

    namespace = {}
    relative_path_pattern = (
        r'"(warehouse|drifters|wells|inbox|stations\.parquet|checkpoints/inbox)"'
    )
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(re.sub(relative_path_pattern, rf'"{tmp_path}/\1"', example), namespace)
    assert (
        namespace["warehouse"].signals.read().select("feature_type").distinct().count()
        == 3
    )
