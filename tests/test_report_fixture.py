"""Report enrichment on a hand fixture of codes; the names are made up."""

from datetime import date

from quietfeed.operators.report import alert_report, with_department, with_territory_name


def _inputs(spark):
    runs = spark.createDataFrame(
        [(uid, i) for i, uid in enumerate(["FRCOMM01001", "FRCOMM2A004", "FREPCI200000172", "FRCOMM97101", "FRCOMM99999"])],
        "territory_uid string, id long",
    )
    territories = spark.createDataFrame(
        [("01001", "Alpha"), ("2A004", "Beta"), ("200000172", "Gamma"), ("97101", "Delta")],
        "code_commune string, nom_commune string",
    )
    departments = spark.createDataFrame(
        [("01", "North"), ("2A", "Island"), ("20", "Decoy"), ("971", "Overseas")], "dept_code string, dept_name string"
    )
    return runs, territories, departments


def test_names_and_departments(spark):
    runs, territories, departments = _inputs(spark)
    named = with_department(with_territory_name(runs, territories), departments)
    got = {r.territory_uid: (r.nom_commune, r.dept_name) for r in named.collect()}
    assert got == {
        "FRCOMM01001": ("Alpha", "North"),
        "FRCOMM2A004": ("Beta", "Island"),
        "FREPCI200000172": ("Gamma", None),
        "FRCOMM97101": ("Delta", None),
    }


def test_report_columns(spark):
    runs, territories, departments = _inputs(spark)
    out = alert_report(runs.withColumn("website", runs.territory_uid), territories, departments, as_of=date(2024, 5, 15))
    assert out.columns[-5:] == ["code commune", "Nom", "Nom département", "Id de l'alerte", "Date de mise à jour"]
    assert "Code" in out.columns and "URL" in out.columns
    assert {r["Date de mise à jour"] for r in out.collect()} == {"2024-05-15"}
    assert out.count() == 4
