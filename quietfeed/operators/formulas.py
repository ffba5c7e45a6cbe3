"""Values for formula cells saved without a result, computed as joins.

The formulas a review sheet holds are small: an operand on its own, one comparison
or arithmetic operation between two operands, or ``IF(comparison, a, b)``, all of it
possibly in parentheses.  An operand is a cell of the same sheet, a number, a quoted
text, TRUE or FALSE.  The formula text is split with regular expressions, references
are resolved by an equi-join to the cell values, and the result is computed with column
expressions.  A formula can use what another one gave: each pass is written, and passes
go on until one gives nothing new, so chains can have any length.  Other formulas are
left null and marked unsupported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietfeed.session import scratch_path, written_copy

KEY = ["path", "sheet", "address"]
_REF = r"\$?[A-Z]{1,3}\$?[0-9]+"
_NUM = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_OPERAND = rf'({_REF}|{_NUM}|"(?:[^"]|"")*+"|TRUE|FALSE)'
_COMPARE = r"(<=|>=|<>|=|<|>)"
_ONE = rf"^([-+]?)\s*{_OPERAND}$"
_TWO = rf"^{_OPERAND}\s*(<=|>=|<>|=|<|>|\+|-|\*|/)\s*{_OPERAND}$"
#: Without the closing parentheses, which are counted apart.
_IF = rf"^(?i:IF)\(\s*{_OPERAND}\s*{_COMPARE}\s*{_OPERAND}\s*,\s*{_OPERAND}\s*,\s*{_OPERAND}$"
_VALUE = "struct<kind:string,text:string>"
#: In a comparison of different kinds every number is below every text, and that below both truth values.
_RANKS = ("number", "string", "boolean")


def _value(kind: Column | str, text: Column) -> Column:
    return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), text.cast("string").alias("text"))


def _parse(formula: Column) -> Column:
    """Struct of the operator (null when unsupported) and the operands as written."""
    opened = F.length(F.regexp_replace(F.regexp_extract(formula, r"^[\s(]*", 0), r"\s", ""))
    closed = F.length(F.regexp_replace(F.regexp_extract(formula, r"[\s)]*$", 0), r"\s", ""))
    core = F.regexp_replace(formula, r"^[\s(]+|[\s)]+$", "")

    def pick(pattern: str, *groups: int) -> Column:
        return F.array(*[F.regexp_extract(core, pattern, g) for g in groups])

    def parsed(op: Column, operands: Column) -> Column:
        return F.struct(op.alias("op"), operands.alias("operands"))

    sign = F.regexp_extract(core, _ONE, 1)
    return (
        F.when((opened == closed) & core.rlike(_ONE), parsed(F.concat(F.lit("one"), sign), pick(_ONE, 2)))
        .when((opened == closed) & core.rlike(_TWO), parsed(F.regexp_extract(core, _TWO, 2), pick(_TWO, 1, 3)))
        .when((opened + 1 == closed) & core.rlike(_IF), parsed(F.concat(F.lit("if"), F.regexp_extract(core, _IF, 2)), pick(_IF, 1, 3, 4, 5)))
        .otherwise(parsed(F.lit(None).cast("string"), F.array().cast("array<string>")))
    )


def _literal(operand: Column) -> Column:
    quoted = F.replace(F.regexp_extract(operand, r'^"((?s:.*))"$', 1), F.lit('""'), F.lit('"'))
    return (
        F.when(operand.startswith('"'), _value("string", quoted))
        .when(operand.isin("TRUE", "FALSE"), _value("boolean", operand))
        .when(operand.rlike(f"^{_NUM}$"), _value("number", operand))
    )


def _with_operands(formulas: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``v``, the operands' values in order: null while unknown, kind 'blank' for an empty cell."""
    each = formulas.select(*KEY, F.posexplode("operands").alias("n", "operand"))
    each = each.withColumn("ref", F.when(F.col("operand").rlike(f"^{_REF}$"), F.replace("operand", F.lit("$"), F.lit(""))))
    found = values.select(F.col("path").alias("in_path"), F.col("sheet").alias("in_sheet"), F.col("address").alias("at"), "value")
    joined = each.join(found, (F.col("path") == F.col("in_path")) & (F.col("sheet") == F.col("in_sheet")) & (F.col("ref") == F.col("at")), "left")
    value = F.when(F.col("ref").isNull(), _literal(F.col("operand"))).when(
        F.col("at").isNull(), _value("blank", F.lit(""))).otherwise(F.col("value"))
    # A formula has at most four operands.
    gathered = joined.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("n", value.alias("v")))).alias("vs"))
    return formulas.join(gathered.select(*KEY, F.transform("vs", lambda x: x["v"]).alias("v")), KEY, "left")


def _number(v: Column) -> Column:
    return F.when(v["kind"] == "blank", 0.0).when(v["kind"] == "boolean", (v["text"] == "TRUE").cast("double")).otherwise(
        v["text"].try_cast("double"))


def _compare(op: Column, a: Column, b: Column) -> Column:
    """A spreadsheet comparison; a blank cell is 0, empty text or FALSE, as its partner asks."""

    def rank(v: Column, other: Column) -> Column:
        kind = F.when(v["kind"] != "blank", v["kind"]).when(other["kind"] != "blank", other["kind"]).otherwise("number")
        return F.array_position(F.array(*[F.lit(k) for k in _RANKS]), kind)

    ra, rb = rank(a, b), rank(b, a)
    text = ra == 2
    eq = (ra == rb) & F.when(text, F.lower(a["text"]) == F.lower(b["text"])).otherwise(_number(a) == _number(b))
    lt = F.when(ra != rb, ra < rb).when(text, F.lower(a["text"]) < F.lower(b["text"])).otherwise(_number(a) < _number(b))
    return (
        F.when(op == "=", eq).when(op == "<>", ~eq).when(op == "<", lt).when(op == ">", ~lt & ~eq)
        .when(op == "<=", lt | eq).when(op == ">=", ~lt)
    )


def _shown(x: Column) -> Column:
    return F.regexp_replace(F.round(x, 10).cast("string"), r"\.0$", "")


def _result(op: Column, v: Column) -> Column:
    """The value of a formula whose operands are all known."""
    a, b = F.get(v, F.lit(0)), F.get(v, F.lit(1))
    x, y = _number(a), _number(b)
    arith = F.when(op == "+", x + y).when(op == "-", x - y).when(op == "*", x * y).when(op == "/", F.try_divide(x, y))

    def plain(one: Column) -> Column:
        return F.when(one["kind"] == "blank", _value("number", F.lit("0"))).otherwise(one)

    bad = F.filter(v, lambda one: one["kind"] == "error")
    chosen = F.when(_compare(F.substring(op, 3, 2), a, b), F.get(v, F.lit(2))).otherwise(F.get(v, F.lit(3)))
    truth = F.when(_compare(op, a, b), "TRUE").otherwise("FALSE")
    wrong = _value("error", F.lit("#VALUE!"))
    return (
        F.when(op.startswith("if"), F.when(F.size(F.filter(F.slice(v, 1, 2), lambda one: one["kind"] == "error")) > 0, F.get(bad, F.lit(0)))
               .otherwise(plain(chosen)))
        .when(F.size(bad) > 0, F.get(bad, F.lit(0)))
        .when(op == "one-", F.when(x.isNull(), wrong).otherwise(_value("number", _shown(-x))))
        .when(op.startswith("one"), plain(a))
        .when(op.rlike("[<>=]"), _value("boolean", truth))
        .when(x.isNull() | y.isNull(), wrong)
        .when((op == "/") & (y == 0), _value("error", F.lit("#DIV/0!")))
        .otherwise(_value("number", _shown(arith)))
    )


def evaluate_formulas(cells: DataFrame) -> DataFrame:
    """Every formula cell with the value computed from its formula.

    ``cells`` is the long cell table.  The result has ``path, sheet, address,
    formula, cached, value, value_type, supported``; cells whose formula has a
    cached result are evaluated too, which lets the evaluator be checked.  An
    operation without a result gives a value of type 'error', as in the spreadsheet;
    formulas that refer to each other in a circle stay null.
    """
    spark = cells.sparkSession
    stored = F.when(F.col("formula").isNull(), F.col("literal")).otherwise(F.col("cached"))
    guessed = F.when(stored.isin("TRUE", "FALSE"), "boolean").when(stored.rlike(f"^{_NUM}$"), "number").otherwise("string")
    kind = F.coalesce("value_type", guessed) if "value_type" in cells.columns else guessed
    known = cells.select(*KEY, F.when(stored.isNotNull(), _value(kind, stored)).alias("value")).where("value is not null")
    known = written_copy(known, "cell-values")
    parsed = cells.where(F.col("formula").isNotNull()).select(*KEY, "formula", "cached", _parse(F.col("formula")).alias("p"))
    parsed = written_copy(parsed.select(*KEY, "formula", "cached", F.col("p.op").alias("op"), F.col("p.operands").alias("operands")), "formulas")
    left, solved_path = parsed.where("op is not null"), scratch_path(spark, "formula-values")
    solved = spark.createDataFrame([], f"path string, sheet string, address string, cached string, value {_VALUE}")
    schema, done = solved.schema, 0
    while True:
        given = solved.where("cached is null").select(*KEY, "value")
        waiting = left.where("cached is null").select(*KEY, F.lit(None).cast(_VALUE).alias("value"))
        tried = _with_operands(left, known.unionByName(given).unionByName(waiting))
        ready = ~F.exists("v", lambda one: one.isNull())
        tried = tried.select(*left.columns, F.when(ready, _result(F.col("op"), F.col("v"))).alias("value"))
        tried = written_copy(tried, "formula-pass")
        tried.where("value is not null").select(*schema.names).write.mode("append").parquet(solved_path)
        solved = spark.read.schema(schema).parquet(solved_path)
        left, before, done = tried.where("value is null").select(*left.columns), done, solved.count()
        if done == before or left.isEmpty():
            break
    return parsed.join(solved.select(*KEY, "value"), KEY, "left").select(
        *KEY, "formula", "cached", F.col("value.text").alias("value"), F.col("value.kind").alias("value_type"),
        F.col("op").isNotNull().alias("supported"))
