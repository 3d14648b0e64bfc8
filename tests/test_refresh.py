"""Which finished tables a refresh uses again."""

import linecache
import types

from tractlens.plans import refresh


def _module(path, code):
    path.write_text(code)
    linecache.clearcache()
    module = types.ModuleType("rules")
    module.__file__ = str(path)
    return module


def test_changed_rules_give_another_version(tmp_path):
    path = tmp_path / "rules.py"
    first = refresh.rules_version([_module(path, "LIMIT = 30\n")])
    assert refresh.rules_version([_module(path, "LIMIT = 30\n")]) == first
    assert refresh.rules_version([_module(path, "LIMIT = 31\n")]) != first


def test_tables_are_rebuilt_after_a_change(spark, tmp_path):
    """A load is written once, used again, and written anew under new rules."""
    built = []

    class Model:
        def __init__(self):
            self.stored = {}

        def forget(self):
            pass

        @property
        def numbers(self):
            built.append(1)
            return spark.range(3)

    for version, writes in (("a", 1), ("a", 1), ("b", 2), ("b", 2)):
        assert refresh._step(spark, Model(), str(tmp_path), version, "numbers", "numbers") == 3
        assert len(built) == writes
