"""Reading text releases with different columns."""

import pytest

from tractlens.sources.text_files import read_release_files

ODD = ["00123", " outer spaces ", 'a "quoted" word', '"', 'ends with "', "back\\slash\\", 'mixed \\" and ,',
       "two\nlines", "two\r\nlines", "tab\there", "é 日本語", "#no comment", "1e3", "NULL", "'single'", "a,b,,c"]


def _write(path, columns, rows):
    path.mkdir()
    for part in (0, 1):
        lines = [columns, *rows[part::2]]
        text = "\n".join(",".join('"' + (v or "").replace('"', '""') + '"' for v in line) for line in lines) + "\n"
        (path / f"part-{part}.csv").write_bytes(text.encode())
    return str(path)


def test_every_value_survives_and_columns_match_by_name(spark, tmp_path):
    rows = [(str(i), value) for i, value in enumerate(ODD)]
    first = _write(tmp_path / "first", ["id", "value"], rows + rows[:3])
    second = _write(tmp_path / "second", ["EXTRA", " VALUE ", "ID"], [("x", v, i) for i, v in rows] + [("", "", "9")])
    expected = [(i, v, None) for i, v in rows + rows[:3]] + [(i, v, "x") for i, v in rows] + [("9", None, None)]
    for paths in ([first, second], [second, first]):
        table = read_release_files(spark, paths, ["id", "value", "extra", "missing"])
        assert {f.dataType.simpleString() for f in table.schema} == {"string"}
        assert sorted(map(tuple, table.collect()), key=str) == sorted([(*r, None) for r in expected], key=str)
    assert read_release_files(spark, [first, second]).columns == ["id", "value", "extra"]


def test_files_of_one_release_must_agree(spark, tmp_path):
    path = _write(tmp_path / "one", ["id", "value"], [("1", "a"), ("2", "b")])
    (tmp_path / "one" / "part-2.csv").write_text("value,id\nc,3\n")
    with pytest.raises(Exception, match="header"):
        read_release_files(spark, [path]).collect()
    with pytest.raises(ValueError, match="twice"):
        read_release_files(spark, [_write(tmp_path / "two", ["id", "ID "], [("1", "2")])])
    with pytest.raises(ValueError):
        read_release_files(spark, [])
