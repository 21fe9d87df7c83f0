"""Package hygiene: the library stands alone and keeps to distributed, JVM-side idioms."""

import pathlib
import re

PACKAGE = pathlib.Path(__file__).resolve().parent.parent / "tallyspark"
SOURCES = sorted(PACKAGE.rglob("*.py"))


def test_no_machine_local_checkpoints_or_row_udfs():
    for path in SOURCES:
        text = path.read_text()
        assert "localCheckpoint" not in text, path
        assert not re.search(r"\bF\.udf\(|@udf\b|\.rdd\b", text), path


def test_no_fixed_data_paths():
    for path in SOURCES:
        assert "/root/" not in path.read_text(), path


def test_readme_lists_every_query():
    import importlib
    import inspect

    readme = (PACKAGE.parent / "README.md").read_text()
    for module in ("broadcast", "text", "fleet", "weather", "shows", "fractions"):
        m = importlib.import_module(f"tallyspark.plans.{module}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == m.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                assert f"`{name}`" in readme, name
