import re
from pathlib import Path

from tidewell import llm


def test_readme_example_runs(spark, sample_dir, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    namespace = {"spark": spark, "tables": sample_dir, "output": tmp_path}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert len(namespace["ids"]) == 2048 and 50256 in namespace["ids"]
