"""Fields of the nested feed, noted load by load."""
from tripflow.operators.versions import changed_rows
from tripflow.session import run_dir
from tripflow.sources.json_fields import fields_of


def test_every_value_has_a_path_and_a_type():
    assert fields_of('{"a": {"B": [1, 2.5, null, [true]]}, "a b": "x", "n": null, "e": {}}') == {
        ("a", "object"), ("a.B", "list"), ("a.B[]", "number"), ("a.B[]", "list"), ("a.B[][]", "boolean"), ("a b", "text"), ("e", "object")}
    for other in (None, "", "[1]", "3", '{"a": NaN}', '{"a": '):
        assert fields_of(other) == set()


def test_versions_are_compared_with_nulls(spark):
    kind = "zone string, trips int, mean double"
    before = spark.createDataFrame([("same", 1, 1.0), (None, 2, 1.0), ("gone", None, 1.0), ("null", None, 1.0)], kind)
    after = spark.createDataFrame([("same", 1, 9.0), (None, 3, 1.0), ("new", None, 1.0), ("null", None, 2.0)], kind)
    found = changed_rows(before, after, ["zone"], ["trips"]).select("zone", "change", "before.trips", "after.trips").collect()
    assert {tuple(r) for r in found} == {(None, "changed", 2, 3), ("gone", "removed", None, None), ("new", "added", None, None)}
