"""Workbook decoding on hand-written XML, and export round trips."""

import io
import os
import zipfile

import pytest


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_formula_blank_and_chain(spark):
    cells = spark.createDataFrame(
        [("p", "s", "B1", None, "A1>9", None), ("p", "s", "C1", None, "A1=0", None),
         ("p", "s", "D1", None, 'IF(C1=TRUE,"yes","no")', None), ("p", "s", "E1", "4", None, None),
         ("p", "s", "F1", None, "E1*2.5", None), ("p", "s", "G1", None, "SUM(E1:F1)", None)],
        "path string, sheet string, address string, literal string, formula string, cached string",
    )
    from quietfeed.operators.formulas import evaluate_formulas

    got = {r.address: (r.value, r.supported) for r in evaluate_formulas(cells).collect()}
    assert got["B1"] == ("FALSE", True)
    assert got["C1"] == ("TRUE", True)
    assert got["D1"] == ("yes", True)
    assert got["F1"] == ("10", True)
    assert got["G1"] == (None, False)


def test_formula_kinds_and_chains(spark):
    from quietfeed.operators.formulas import evaluate_formulas

    formulas = {
        "B1": "(A1-A2)", "B2": "((A1))", "B3": "-A1", "B4": "A1-A2-1", "B5": "A1+A2*2", "B6": "other!A1", "B7": '"5"=5',
        "B8": "IF(A1=5,TRUE,FALSE)", "B9": "A1/Z9", "B10": "B9+1", "B11": '(IF(A3="x","a)","b"))', "B12": "B12+1", "B13": "A3*2",
        "C1": "A1+1", "C2": "C1+1", "C3": "C2+1", "C4": "C3+1", "C5": "(A1)-(A2)", "B14": "Z9", "B15": 'Z9=""', "B16": "$A$1=5",
    }
    rows = [("p", "s", "A1", "number", "5", None, None), ("p", "s", "A2", "number", "1.5", None, None), ("p", "s", "A3", "string", "x", None, None)]
    rows += [("p", "s", address, None, None, f, None) for address, f in formulas.items()]
    cells = spark.createDataFrame(
        rows, "path string, sheet string, address string, value_type string, literal string, formula string, cached string")
    got = {r.address: (r.value, r.value_type) for r in evaluate_formulas(cells).collect() if r.supported}
    assert got == {
        "B1": ("3.5", "number"), "B2": ("5", "number"), "B3": ("-5", "number"), "B7": ("FALSE", "boolean"), "B8": ("TRUE", "boolean"),
        "B9": ("#DIV/0!", "error"), "B10": ("#DIV/0!", "error"), "B11": ("a)", "string"), "B12": (None, None), "B13": ("#VALUE!", "error"),
        "C1": ("6", "number"), "C2": ("7", "number"), "C3": ("8", "number"), "C4": ("9", "number"),
        "B14": ("0", "number"), "B15": ("TRUE", "boolean"), "B16": ("TRUE", "boolean"),
    }
