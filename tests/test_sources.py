"""Round trips of the lookup files, batch unions and stage snapshots; the
names and codes are made up for the tests."""
from quietfeed.session import scratch_path
from quietfeed.sources.dimensions import (
    read_departments_json,
    read_territories_tsv,
    write_departments_json,
    write_territories_tsv,
)


def test_territories_tsv_keeps_codes_as_text(spark):
    t = spark.createDataFrame(
        [("01001", "Saint-Éloi ", "200000172"), ("2A004", "L’Île", None), ("97101", None, "200000001")],
        "`code commune` string, `nom commune` string, code_epci string",
    )
    path = scratch_path(spark, "tsv")
    write_territories_tsv(t, path)
    back = read_territories_tsv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, t.collect()), key=str)
    assert dict(back.dtypes)["code commune"] == "string"


def test_territory_names_survive_any_text(spark):
    from quietfeed.sources.dimensions import read_territory_names

    names = [' a "b" ', "tab\there", "line\r\nbreak", "\rx", "NA", "ends\\", "'", "#", "\n", None]
    t = spark.createDataFrame([(f"0{n}", name) for n, name in enumerate(names)] + [("2A", "")], "code_commune string, nom_commune string")
    path = scratch_path(spark, "tsv")
    write_territories_tsv(t, path)
    back = read_territory_names(spark, path)
    assert back.columns == ["code_commune", "nom_commune"]
    assert sorted(map(tuple, back.collect())) == [(f"0{n}", name) for n, name in enumerate(names)] + [("2A", None)]


def test_departments_json_round_trip(spark):
    d = spark.createDataFrame([("01", "Aïn"), ("2A", "Corse-du-Sud"), ("971", "Guadeloupe ")], "dept_code string, dept_name string")
    path = scratch_path(spark, "dept")
    write_departments_json(d, path)
    assert sorted(map(tuple, read_departments_json(spark, path).collect())) == sorted(map(tuple, d.collect()))
