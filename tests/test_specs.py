"""Specs: hand-worked cases, a plain-Python evaluator of every gold spec, scoring and catalog SQL."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, spark_rows
from quarry.operators import specs as Q
from quarry.plans import table_qa

SPEC_SCHEMA = "question_id long, table_id string, sel array<int>, agg array<int>, conds array<array<string>>, cond_conn_op int"


@pytest.fixture(scope="module")
def tiny(spark):
    """Table t(name text, price real, code text): (a, 10, '9'), (b, 20, '10'), (c, null, 'x'); made up."""
    cat = spark.createDataFrame([("t", 1, ["name", "price", "code"], ["text", "real", "text"], 3)],
                                "id string, seq long, header array<string>, types array<string>, n_cols int")
    rows = [("a", 10.0, "9"), ("b", 20.0, "10"), ("c", None, "x")]
    cells = []
    for i, (n, p, c) in enumerate(rows):
        cells += [("t", i, 0, n, None), ("t", i, 1, None if p is None else str(int(p)), p), ("t", i, 2, c, None)]
    return cat, spark.createDataFrame(cells, "table_id string, row_id long, col int, text string, num double")


CASES = [
    ([0], [0], [["1", "0", "15"]], 0, "ok", [["b"]]),
    ([0], [0], [["2", "1", "9"]], 0, "ok", [["b"]]),
    ([0], [0], [["1", "1", "abc"]], 0, "ok", [["a"], ["b"]]),
    ([1, 1], [4, 5], [["0", "2", "z"]], 0, "ok", [["0", None]]),
    ([0, 1], [0, 2], [["1", "0", "0"]], 0, "ok", [["b", "20"]]),
    ([0], [0], [["0", "2", "a"], ["0", "2", "c"]], 2, "ok", [["a"], ["c"]]),
    ([0], [0], [["0", "2", "a"], ["0", "2", "c"]], 0, "Error1", None),
    ([0], [0], [], 0, "Error2", None),
    ([9], [0], [["0", "2", "a"]], 0, "Error3", None),
]


@pytest.mark.parametrize("sel,agg,conds,conn,status,expected", CASES)
def test_hand_worked_specs(spark, tiny, sel, agg, conds, conn, status, expected):
    cat, cells = tiny
    spec = spark.createDataFrame([(1, "t", sel, agg, conds, conn)], SPEC_SCHEMA)
    res = Q.result_text(Q.execute_specs(Q.spec_status(spec, cat), cells)).orderBy("rank").collect()
    assert {r["status"] for r in res} == {status}
    if expected is None:
        assert all(r["vals"] is None for r in res)
    else:
        assert [list(r["vals"]) for r in res] == expected


# --- A plain-Python evaluator of the matching and aggregation rules. -------------

PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
LEAD = re.compile(r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def _holds(op, is_real, text, num, val):
    if text is None:
        return False
    vnum = float(val) if PLAIN.match(val) else None
    if is_real and num is not None and vnum is not None:
        a, b = num, vnum
    elif is_real and num is not None:
        return op in (1, 3)
    else:
        a, b = text.encode(), val.encode()
    return [a > b, a < b, a == b, a != b][op]


def _key(v):
    n, t = v
    return (0, n, "") if n is not None else (1, 0.0, t.encode())


def _fmt(v):
    n, t = v
    if n is None:
        return t
    if n == math.floor(n) and abs(n) < 1e15:
        return str(int(n))
    return repr(n)


def _same(a, b):
    """Equal rows; numbers may differ in their last bits, since sums depend on the order of their terms."""
    def close(x, y):
        return x == y or (None not in (x, y) and PLAIN.match(x) and PLAIN.match(y) and math.isclose(float(x), float(y), rel_tol=1e-12))

    return a[:3] == b[:3] and (a[3] == b[3] or len(a[3]) == len(b[3]) and all(map(close, a[3], b[3])))


def brute_results(specs, catalog, cells):
    """Answers of every spec by direct iteration over its table; rows (question_id, rank, status, vals)."""
    out = []
    for s in specs:
        c = catalog.get(s["table_id"])
        sel, agg, conds, conn = s["sel"] or [], s["agg"] or [], s["conds"] or [], s["cond_conn_op"]
        n = c["n_cols"] if c else None
        k = min(len(sel), len(agg))

        def ok_int(x, hi):
            return x is not None and re.fullmatch(r"[+-]?[0-9]+", x) and 0 <= int(x) <= hi

        if len(conds) > 1 and conn == 0:
            status = "Error1"
        elif not sel or not agg or not conds:
            status = "Error2"
        elif (n is None or conn is None or not 0 <= conn <= 2 or any(x is None or not 0 <= x < n for x in sel[:k])
              or any(a is None or not 0 <= a <= 5 for a in agg[:k])
              or any(len(cd) != 3 or not ok_int(cd[0], n - 1) or not ok_int(cd[1], 3) or cd[2] is None for cd in conds)):
            status = "Error3"
        else:
            status = "ok"
        if status != "ok":
            out.append((s["question_id"], 1, status, None))
            continue
        table = cells.get(s["table_id"], {})
        real = [t == "real" for t in c["types"]]
        rows = sorted(table)
        match = []
        for r in rows:
            hits = [_holds(int(cd[1]), real[int(cd[0])], *table[r].get(int(cd[0]), (None, None)), cd[2]) for cd in conds]
            if (any(hits) if conn == 2 else all(hits)):
                match.append(r)

        def val(r, col):
            text, num = table[r].get(col, (None, None))
            return (num if real[col] else None, text)

        pairs = list(zip(sel[:k], agg[:k]))
        if not any(a != 0 for _, a in pairs):
            for i, r in enumerate(match):
                out.append((s["question_id"], i + 1, "ok", [_fmt(val(r, col)) for col, _ in pairs]))
            continue
        ext = [(col, a) for col, a in pairs if a in (2, 3)]
        anchor = None
        if len(ext) == 1:
            col, a = ext[0]
            present = [r for r in match if val(r, col)[1] is not None]
            if present:
                best = max(present, key=lambda r: (_key(val(r, col)), -r)) if a == 2 else min(
                    present, key=lambda r: (_key(val(r, col)), r))
                anchor = best
        if anchor is None and match:
            anchor = match[0]
        vals = []
        for col, a in pairs:
            vs = [val(r, col) for r in match if val(r, col)[1] is not None]
            if a == 0:
                vals.append(None if anchor is None else _fmt(val(anchor, col)))
                continue
            if a == 4:
                vals.append(str(len(vs)))
                continue
            if not vs:
                vals.append(None)
                continue
            if a in (1, 5):
                nums = [v[0] if v[0] is not None else (float(LEAD.match(v[1]).group(1)) if LEAD.match(v[1]) else 0.0)
                        for v in vs]
                vals.append(_fmt((sum(nums) / len(nums) if a == 1 else sum(nums), None)))
            else:
                vals.append(_fmt(max(vs, key=_key) if a == 2 else min(vs, key=_key)))
        out.append((s["question_id"], 1, "ok", vals))
    return out


def test_batch_execution_equals_direct_evaluation(spark):
    from conftest import data_root

    root = data_root("sf0.01")
    qs = table_qa.questions(spark, root)
    specs = [r.asDict(recursive=True) for r in table_qa.gold_specs(qs).collect()]
    catalog = {r["id"]: r.asDict() for r in table_qa.catalog(spark, root).collect()}
    cells = {}
    for r in table_qa.cells(spark, root).collect():
        cells.setdefault(r["table_id"], {}).setdefault(r["row_id"], {})[r["col"]] = (r["text"], r["num"])
    expected = brute_results(specs, catalog, cells)
    got = spark_rows(table_qa.run_spec_batch(spark, root))

    def norm(rows):
        return sorted((q, rk, st, None if v is None else tuple(v)) for q, rk, st, v in rows)

    exp = norm(expected)
    act = norm(got.itertuples(index=False, name=None))
    assert len(exp) == len(act)
    bad = [(a, b) for a, b in zip(act, exp) if not _same(a, b)]
    assert not bad, bad[:5]


def test_slot_accuracy_rules(spark):
    gold = spark.createDataFrame([(1, [0], [0], [["0", "2", "a"], ["1", "2", "c"]], 2),
                                  (2, [0], [0], [["0", "2", "a"], ["1", "2", "c"]], 2),
                                  (3, [1], [0], [["0", "2", "a"]], 0)],
                                 "question_id long, sel array<int>, agg array<int>, conds array<array<string>>, cond_conn_op int")
    pred = spark.createDataFrame([(1, [0], [0], [["1", "2", "c"], ["0", "2", "a"]], 2),
                                  (2, [0], [0], [["0", "2", "a"]], 2)],
                                 "question_id long, p_sel array<int>, p_agg array<int>, p_conds array<array<string>>, p_cond_conn_op int")
    flags = {r["question_id"]: r.asDict() for r in Q.slot_flags(gold, pred).collect()}
    assert flags[1]["all"] and flags[1]["cond_val"]
    assert not flags[2]["cond_num"] and not flags[2]["cond_col"] and flags[2]["sel_col"]
    assert not any(v for k, v in flags[3].items() if k != "question_id")


def test_execution_match_ignores_order_and_matches_errors(spark, tiny):
    cat, cells = tiny
    gold = spark.createDataFrame([(1, "t", [0, 1], [0, 0], [["1", "0", "0"]], 0),
                                  (2, "t", [0], [0], [], 0)], SPEC_SCHEMA)
    pred = spark.createDataFrame([(1, "t", [1, 0], [0, 0], [["1", "0", "0"]], 0),
                                  (2, "t", [1], [0], [], 0)], SPEC_SCHEMA)
    qs = spark.createDataFrame([(1,), (2,), (3,)], "question_id long")
    res = {r["question_id"]: r for r in Q.compare_results(
        Q.execute_specs(Q.spec_status(gold, cat), cells), Q.execute_specs(Q.spec_status(pred, cat), cells), qs).collect()}
    assert res[1]["match"] and res[2]["match"] and res[2]["equal_error"] and not res[3]["match"]


@pytest.mark.parametrize("name", ["latest_catalog", "questions_with_table", "char_tokens", "value_spans",
                                  "pad_batches", "head_rows", "spec_value_candidates"])
def test_matches_reference_sql(spark, root, name):
    assert_same(getattr(table_qa, name)(spark, root), root, getattr(table_qa, name.upper() + "_SQL"))


def test_eval_job_report(spark, root):
    r = table_qa.table_qa_eval_job(spark, root).first()
    assert r["n"] > 0 and 0 <= r["logic_form_accuracy"] <= 1 and 0 <= r["execution_accuracy"] <= 1


def test_condition_hits_equal_pairwise_evaluation(spark):
    # Made-up cells: numbers, "-" and "约" prefixes in a real column, text that looks numeric, nulls.
    cells = spark.createDataFrame([
        ("t", 0, 0, "10", 10.0), ("t", 1, 0, "-", None), ("t", 2, 0, "约5", None), ("t", 3, 0, None, None),
        ("t", 4, 0, "10.0", 10.0), ("t", 0, 1, "10", None), ("t", 1, 1, "abc", None), ("t", 2, 1, "-", None),
        ("t", 3, 1, "10", None),
    ], "table_id string, row_id long, col int, text string, num double")
    conds = spark.createDataFrame([
        (1, "t", 0, 0, Q.OP_EQ, "10", True), (2, "t", 0, 0, Q.OP_EQ, "-", True), (3, "t", 0, 0, Q.OP_EQ, "约5", True),
        (4, "t", 0, 1, Q.OP_EQ, "10", False), (5, "t", 0, 1, Q.OP_EQ, "10.0", False), (6, "t", 0, 0, Q.OP_NE, "10", True),
        (7, "t", 0, 0, Q.OP_GT, "7", True), (8, "t", 0, 0, Q.OP_LT, "abc", True), (9, "t", 0, 1, None, "abc", False),
        (10, "t", 0, 0, Q.OP_EQ, "10", None), (11, "t", 1, 0, Q.OP_EQ, "10", True), (12, "t", 0, 5, Q.OP_EQ, "10", True),
    ], "question_id long, table_id string, ci int, col int, op int, val string, is_real boolean")
    conds = conds.withColumn("val_num", F.when(F.col("val").rlike(Q.PLAIN_NUMBER), F.col("val").try_cast("double")))
    got = sorted(tuple(r) for r in Q.matching_rows(conds.withColumn("conn", F.lit(0)), cells).collect())
    holds = Q.cond_holds(F.col("op"), F.col("is_real"), F.col("num"), F.col("text"), F.col("val"), F.col("val_num"))
    pairwise = conds.join(cells, ["table_id", "col"]).where(holds).select("question_id", "row_id")
    assert got == sorted(tuple(r) for r in pairwise.collect())
    assert (1, 0) in got and (1, 4) in got and (2, 1) in got and (4, 0) in got and (4, 3) in got


def test_ranges_are_tested_where_equalities_hold(spark):
    cells = spark.createDataFrame([("t", r, c, str(r % 50 if c == 0 else r), float(r % 50 if c == 0 else r)) for r in range(500) for c in range(2)],
                                  "table_id string, row_id long, col int, text string, num double")
    number = lambda question, conn, col, op, value: (question, "t", conn, col, op, str(value), True, float(value))
    conds = spark.createDataFrame([number(1, 1, 0, Q.OP_EQ, 7), number(1, 1, 1, Q.OP_GT, 100), number(1, 1, 1, Q.OP_NE, 157),
                                   number(2, 2, 0, Q.OP_EQ, 7), number(2, 2, 1, Q.OP_GT, 490), number(3, 1, 1, Q.OP_GT, 490), number(3, 1, 0, Q.OP_LT, 45)],
                                  "question_id long, table_id string, conn int, col int, op int, val string, is_real boolean, val_num double")
    got: dict = {}
    for r in Q.matching_rows(conds, cells).collect():
        got.setdefault(r["question_id"], set()).add(r["row_id"])
    sevens = set(range(7, 500, 50))
    assert got == {1: {r for r in sevens if r > 100 and r != 157}, 2: sevens | set(range(491, 500)), 3: {r for r in range(491, 500) if r % 50 < 45}}
    passed = spark.createDataFrame([(1, r, 1, 3, 1, False) for r in sevens], "question_id long, row_id long, hits int, n_conds int, n_equal int, any_of boolean")
    assert Q.tested_cells(conds, cells, Q.open_rows(passed)).count() == 2 * len(sevens)


def test_value_candidates_equal_brute_force(spark, root):
    got = {(r["question_id"], r["col"], r["value"]): (r["split"], r["rank"], r["start"], r["length"], r["is_gold"])
           for r in table_qa.spec_value_candidates(spark, root).collect()}
    qs = table_qa.questions(spark, root).collect()
    by_table = {}
    for r in table_qa.cells(spark, root).where(F.col("text").isNotNull() & (F.length("text") > 0)) \
            .select("table_id", "col", "text").distinct().collect():
        by_table.setdefault(r["table_id"], []).append((r["col"], r["text"]))
    expected = {}
    for r in qs:
        q = r["question"]
        gold = None
        if r["sql"] is not None:
            gold = {(int(c[0]), c[2]) for c in r["sql"]["conds"] if c[0] is not None and c[0].lstrip("+-").isdigit()}
        found = {}
        for col, text in by_table.get(r["table_id"], []):
            if text in q:
                found.setdefault(col, []).append(text)
        for col, texts in found.items():
            for rank, text in enumerate(sorted(texts, key=lambda t: (-len(t), q.find(t))), start=1):
                is_gold = None if gold is None else (col, text) in gold
                expected[(r["question_id"], col, text)] = (r["split"], rank, q.find(text) + 1, len(text), is_gold)
    assert got == expected and any(v[4] for v in got.values())
