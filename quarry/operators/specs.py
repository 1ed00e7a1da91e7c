"""Query specs over many small tables, answered in bulk.

A spec is ``sel`` (column ordinals), parallel ``agg`` codes (0 none, 1 AVG,
2 MAX, 3 MIN, 4 COUNT, 5 SUM), ``conds`` as ``[column, operator, value]``
text triples (operators 0 ``>``, 1 ``<``, 2 ``==``, 3 ``!=``) and one
connector ``cond_conn_op`` (0 none, 1 AND, 2 OR). Tables are stored long:
``cells(table_id, row_id, col, text, num)`` where ``num`` is set for plain
numbers in real columns.

Specs stay data: all of them are answered by one join plan whose Spark job
count does not depend on the number of specs. Conditions are joined to the
cells of their column, satisfied conditions are counted per table row,
surviving rows are joined to their selected cells and then listed or
aggregated.

Comparison rules follow loosely typed SQL: in a real column a plain-number
value compares numerically with numeric cells, a non-numeric value is
greater than every number (so only ``<`` and ``!=`` hold), and anything else
compares as text, bytewise. Null cells never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
LEADING_NUMBER = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
AGG_NONE, AGG_AVG, AGG_MAX, AGG_MIN, AGG_COUNT, AGG_SUM = range(6)
OP_GT, OP_LT, OP_EQ, OP_NE = range(4)


def latest_catalog(catalog: DataFrame) -> DataFrame:
    """One record per table id, the one with the largest ``seq``; ``n_cols`` is the header size."""
    rec = catalog.groupBy("id").agg(F.max_by(F.struct("seq", "header", "types"), F.col("seq")).alias("r"))
    return rec.select("id", "r.seq", "r.header", "r.types", F.size("r.header").cast("int").alias("n_cols"))


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One cell per (table, row, column); repeated cells are copies."""
    return cells.dropDuplicates(["table_id", "row_id", "col"])


def as_int(s: Column) -> Column:
    """Integer text to int; anything else null."""
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def spec_status(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Status of each spec before execution: 'ok' or the first error that applies.

    ``specs`` has ``question_id, table_id, sel, agg, conds, cond_conn_op``;
    ``catalog`` is the latest catalog. Error1: several conditions without a
    connector. Error2: empty select, aggregate or condition list. Error3:
    unknown table, an out-of-range ordinal or code, or a malformed condition.
    Select and aggregate lists of unequal length are paired up to the shorter.
    """
    cat = catalog.select(F.col("id").alias("table_id"), "n_cols", "types")
    j = specs.join(cat, "table_id", "left")
    n_pairs = F.least(F.size("sel"), F.size("agg"))
    sel_p = F.slice("sel", 1, n_pairs)
    agg_p = F.slice("agg", 1, n_pairs)
    n = F.col("n_cols")
    bad_sel = F.exists(sel_p, lambda c: c.isNull() | (c < 0) | (c >= n))
    bad_agg = F.exists(agg_p, lambda a: a.isNull() | (a < 0) | (a > 5))
    bad_cond = F.exists(
        "conds",
        lambda c: (F.size(c) != 3)
        | as_int(c[0]).isNull()
        | (as_int(c[0]) < 0)
        | (as_int(c[0]) >= n)
        | as_int(c[1]).isNull()
        | (as_int(c[1]) < 0)
        | (as_int(c[1]) > 3)
        | c[2].isNull(),
    )
    status = (
        F.when((F.size("conds") > 1) & (F.col("cond_conn_op") == 0), "Error1")
        .when((F.size("sel") == 0) | (F.size("agg") == 0) | (F.size("conds") == 0), "Error2")
        .when(
            F.col("n_cols").isNull()
            | F.col("cond_conn_op").isNull()
            | (F.col("cond_conn_op") < 0)
            | (F.col("cond_conn_op") > 2)
            | bad_sel
            | bad_agg
            | bad_cond,
            "Error3",
        )
        .otherwise("ok")
    )
    return j.select("question_id", "table_id", "sel", "agg", "conds", "cond_conn_op", "n_cols", "types",
                    status.alias("status"))


def cond_holds(op: Column, is_real: Column, cell_num: Column, cell_text: Column,
               val_text: Column, val_num: Column) -> Column:
    """Whether a condition holds on one cell: numbers compare as numbers in real columns, else as text.

    A null cell never matches; in a real column a numeric cell against a
    non-numeric value satisfies only ``<`` and ``!=``.
    """
    numeric = is_real & cell_num.isNotNull() & val_num.isNotNull()
    text_vs_number = is_real & cell_num.isNotNull() & val_num.isNull()

    def cmp(a: Column, b: Column) -> Column:
        return (
            F.when(op == OP_GT, a > b)
            .when(op == OP_LT, a < b)
            .when(op == OP_EQ, a == b)
            .otherwise(a != b)
        )

    return (
        F.when(cell_text.isNull(), F.lit(False))
        .when(numeric, cmp(cell_num, val_num))
        .when(text_vs_number, op.isin(OP_LT, OP_NE))
        .otherwise(cmp(cell_text, val_text))
    )


def num_text(n: Column) -> Column:
    """The shortest text that reads back as the same number; whole numbers have no fraction."""
    whole = (n == F.floor(n)) & (F.abs(n) < 1e15)
    frac = F.regexp_replace(n.cast("string"), r"\.0(?=E|$)", "")
    return F.when(n.isNull(), F.lit(None).cast("string")).when(whole, n.cast("long").cast("string")).otherwise(frac)


def value_text(v: Column) -> Column:
    """Text of a result value struct ``(n, t)``: the number when there is one, else the text."""
    return F.when(v["n"].isNotNull(), num_text(v["n"])).otherwise(v["t"])


def _is_equality() -> Column:
    return F.coalesce(F.col("op") == OP_EQ, F.lit(False))


def equality_hits(conds: DataFrame, cells: DataFrame) -> DataFrame:
    """``question_id, row_id`` once per equality condition that holds on a table row.

    They join the cells on the value itself (the number for a real column whose cell and value are both
    numbers, else the text), so a large table only sends its matching cells.
    """
    eq = conds.where(_is_equality()).withColumn("is_real", F.coalesce(F.col("is_real"), F.lit(False)))
    present = cells.where(F.col("text").isNotNull())
    by_number = eq.where(F.col("is_real") & F.col("val_num").isNotNull()).join(
        present.where(F.col("num").isNotNull()).select("table_id", "col", "row_id", F.col("num").alias("val_num")),
        ["table_id", "col", "val_num"])
    # A number in a real column never equals a text value, so text equality applies to text columns and non-numbers.
    by_text = eq.join(
        present.select("table_id", "col", "row_id", F.col("text").alias("val"), F.col("num").alias("_cell_num")),
        ["table_id", "col", "val"]).where(~F.col("is_real") | F.col("_cell_num").isNull())
    return by_number.select("question_id", "row_id").unionByName(by_text.select("question_id", "row_id"))


def tested_cells(conds: DataFrame, cells: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """The cells on which ``<``, ``>`` and ``!=`` conditions are tested: those of the column, or only in ``rows`` (question_id, row_id)."""
    other = conds.where(~_is_equality())
    if rows is None:
        return other.join(cells, ["table_id", "col"])
    return rows.join(other, "question_id").join(cells, ["table_id", "col", "row_id"])


def _holding(tested: DataFrame) -> DataFrame:
    return tested.where(cond_holds(F.col("op"), F.col("is_real"), F.col("num"), F.col("text"), F.col("val"), F.col("val_num"))).select(
        "question_id", "row_id")


def open_rows(equal: DataFrame) -> DataFrame:
    """Of rows with ``hits`` equality conditions, those that a spec with AND has still to test: all its equalities hold, other conditions remain."""
    return equal.where(~F.col("any_of") & (F.col("n_equal") < F.col("n_conds")) & (F.col("hits") == F.col("n_equal"))).select("question_id", "row_id")


def matching_rows(conds: DataFrame, cells: DataFrame) -> DataFrame:
    """``question_id, row_id`` of the table rows that a spec's conditions choose.

    ``conds`` has one row per condition, with the spec's connector ``conn`` (2 for OR). Equality
    conditions come first, as few cells match them. In a spec with AND the others are then tested only on
    the rows where all equalities hold; without an equality, or with OR, on all cells of their column.
    """
    of_question = Window.partitionBy("question_id")
    conds = conds.withColumns({"n_conds": F.count("*").over(of_question), "n_equal": F.count(F.when(_is_equality(), 1)).over(of_question),
                               "any_of": F.coalesce(F.col("conn") == 2, F.lit(False))})
    facts = conds.select("question_id", "n_conds", "n_equal", "any_of").distinct()
    counted = lambda hits: hits.groupBy("question_id", "row_id").agg(F.count("*").alias("hits")).join(facts, "question_id")
    equal = cut_lineage(counted(equality_hits(conds, cells)))
    narrowed = counted(_holding(tested_cells(conds, cells, open_rows(equal)))).where(F.col("hits") == F.col("n_conds") - F.col("n_equal"))
    by_column = _holding(tested_cells(conds.where(F.col("any_of") | (F.col("n_equal") == 0)), cells))
    whole = [hits.where(F.col("any_of") | (F.col("hits") == F.col("n_conds"))) for hits in (equal, counted(by_column))]
    return narrowed.unionByName(whole[0]).unionByName(whole[1]).select("question_id", "row_id").distinct()


def execute_specs(status: DataFrame, cells: DataFrame) -> DataFrame:
    """Answer every spec against its table's cells.

    ``status`` is the output of :func:`spec_status`. Returns
    ``question_id, rank, status, vals`` where ``vals`` is an array of
    ``struct<n: double, t: string>`` (``n`` set for numbers), null for errors.
    Non-aggregate specs give one row per matching table row, ranked by
    ``row_id``; specs with an aggregate give one row, also over no rows
    (COUNT 0, other aggregates null). A bare column beside exactly one MIN or
    MAX takes its value from that extreme row, otherwise from the lowest
    matching row.
    """
    cells = cells.select("table_id", "row_id", "col", "text", "num")
    # The valid specs and, below, their matching rows feed several branches; each is materialised once.
    ok = cut_lineage(status.where(F.col("status") == "ok"))
    meta = ok.select(
        "question_id",
        "table_id",
        F.exists(F.slice("agg", 1, F.least(F.size("sel"), F.size("agg"))), lambda a: a != 0).alias("has_agg"),
    )

    conds = ok.select("question_id", "table_id", "types", F.col("cond_conn_op").alias("conn"), F.explode("conds").alias("c")).select(
        "question_id",
        "table_id",
        "conn",
        as_int(F.col("c")[0]).alias("col"),
        as_int(F.col("c")[1]).alias("op"),
        F.col("c")[2].alias("val"),
        (F.try_element_at("types", as_int(F.col("c")[0]) + 1) == "real").alias("is_real"),
    ).withColumn("val_num", F.when(F.col("val").rlike(PLAIN_NUMBER), F.col("val").try_cast("double")))

    rows = matching_rows(conds, cells).join(meta, "question_id").select("question_id", "table_id", "row_id", "has_agg")
    rows = cut_lineage(rows)

    pairs = ok.select(
        "question_id",
        "table_id",
        "types",
        F.posexplode(F.arrays_zip(F.slice("sel", 1, F.least(F.size("sel"), F.size("agg"))).alias("col"),
                                  F.slice("agg", 1, F.least(F.size("sel"), F.size("agg"))).alias("agg"))).alias(
            "pos", "p"),
    ).select(
        "question_id",
        "table_id",
        "pos",
        F.col("p.col").alias("col"),
        F.col("p.agg").alias("agg"),
        (F.try_element_at("types", F.col("p.col") + 1) == "real").alias("is_real"),
    )

    selected = rows.join(pairs.drop("table_id"), "question_id").join(
        cells.withColumnRenamed("text", "c_text").withColumnRenamed("num", "c_num"),
        ["table_id", "row_id", "col"],
        "left",
    )
    cell_val = F.struct(
        F.when(F.col("is_real"), F.col("c_num")).alias("n"), F.col("c_text").alias("t")
    )

    # Plain listings: one result row per matching table row.
    plain = selected.where(~F.col("has_agg")).groupBy("question_id", "row_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", cell_val.alias("v")))), lambda x: x["v"]).alias("vals")
    )
    listed = ranked_within(plain, "question_id", "row_id").select(
        "question_id", F.col("_rank").cast("int").alias("rank"), F.lit("ok").alias("status"), "vals")

    # Aggregates: one result row per spec, over its matching rows (possibly none).
    agg_pairs = pairs.join(meta.where(F.col("has_agg")).select("question_id"), "question_id", "left_semi")
    agg_cells = selected.where(F.col("has_agg"))
    ordering = F.struct(F.when(F.col("c_num").isNull() | ~F.col("is_real"), 1).otherwise(0).alias("k"),
                        F.when(F.col("is_real"), F.col("c_num")).alias("n"), F.col("c_text").alias("t"))
    lead = F.regexp_extract(F.col("c_text"), LEADING_NUMBER, 1)
    lead_num = F.when(F.col("is_real") & F.col("c_num").isNotNull(), F.col("c_num")).otherwise(
        F.when(lead != "", lead.try_cast("double")).otherwise(F.lit(0.0))
    )
    present = F.col("c_text").isNotNull()
    per_pair = agg_cells.groupBy("question_id", "pos").agg(
        F.avg(F.when(present, lead_num)).alias("_avg"),
        F.sum(F.when(present, lead_num)).alias("_sum"),
        F.count(F.when(present, F.lit(1))).alias("_cnt"),
        F.max(F.when(present, ordering)).alias("_max"),
        F.min(F.when(present, ordering)).alias("_min"),
        F.max_by(F.col("row_id"), F.when(present, F.struct(ordering.alias("o"), (-F.col("row_id")).alias("r")))).alias(
            "_max_row"),
        F.min_by(F.col("row_id"), F.when(present, F.struct(ordering.alias("o"), F.col("row_id").alias("r")))).alias(
            "_min_row"),
    )
    extremes = agg_pairs.where(F.col("agg").isin(AGG_MAX, AGG_MIN)).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("_n_ext"), F.first("pos").alias("_ext_pos"), F.first("agg").alias("_ext_agg")
    )
    anchor = (
        per_pair.join(extremes.where(F.col("_n_ext") == 1), "question_id")
        .where(F.col("pos") == F.col("_ext_pos"))
        .select("question_id", F.when(F.col("_ext_agg") == AGG_MAX, F.col("_max_row"))
                .otherwise(F.col("_min_row")).alias("_anchor_row"))
    )
    first_row = rows.where(F.col("has_agg")).groupBy("question_id").agg(F.min("row_id").alias("_first_row"))
    bare_rows = (
        meta.where(F.col("has_agg")).select("question_id")
        .join(anchor, "question_id", "left")
        .join(first_row, "question_id", "left")
        .select("question_id", F.coalesce("_anchor_row", "_first_row").alias("row_id"))
    )
    bare = (
        agg_pairs.where(F.col("agg") == AGG_NONE)
        .join(bare_rows, "question_id")
        .join(cells.withColumnRenamed("text", "c_text").withColumnRenamed("num", "c_num"),
              ["table_id", "row_id", "col"], "left")
        .select("question_id", "pos", cell_val.alias("v"))
    )
    aggregated = agg_pairs.where(F.col("agg") != AGG_NONE).join(per_pair, ["question_id", "pos"], "left").select(
        "question_id",
        "pos",
        F.when(F.col("agg") == AGG_AVG, F.struct(F.col("_avg").alias("n"), F.lit(None).cast("string").alias("t")))
        .when(F.col("agg") == AGG_SUM, F.struct(F.col("_sum").alias("n"), F.lit(None).cast("string").alias("t")))
        .when(F.col("agg") == AGG_COUNT,
              F.struct(F.coalesce(F.col("_cnt"), F.lit(0)).cast("double").alias("n"), F.lit(None).cast("string").alias("t")))
        .when(F.col("agg") == AGG_MAX, F.struct(F.col("_max.n").alias("n"), F.col("_max.t").alias("t")))
        .otherwise(F.struct(F.col("_min.n").alias("n"), F.col("_min.t").alias("t")))
        .alias("v"),
    )
    one_row = aggregated.unionByName(bare).groupBy("question_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "v"))), lambda x: x["v"]).alias("vals")
    ).select("question_id", F.lit(1).alias("rank"), F.lit("ok").alias("status"), "vals")

    errors = status.where(F.col("status") != "ok").select(
        "question_id", F.lit(1).alias("rank"), "status", F.lit(None).cast(listed.schema["vals"].dataType).alias("vals")
    )
    return listed.unionByName(one_row).unionByName(errors)


def ranked_within(df: DataFrame, key: str, order: str) -> DataFrame:
    """Add ``_rank``: 1-based position of each row within its ``key`` by ``order``.

    Computed from global positions and a running maximum of group starts, so
    a key with a huge number of rows is ranked by many tasks.
    """
    from quarry.operators.ordered import neighbours, running_max
    from quarry.operators.quantiles import global_positions

    pos = global_positions(df.withColumn("_o", F.col(order)), [key, "_o"])
    first = neighbours(pos.select(key, "_pos"), [key], [], [1]).select(key, "_pos", F.col("_has__1").isNull().alias("_f"))
    starts = running_max(first, {"_start": (F.when(F.col("_f"), F.col("_pos")).otherwise(F.lit(-1).cast("long")), False)})
    return pos.join(starts.select("_pos", "_start"), "_pos").withColumn(
        "_rank", F.col("_pos") - F.col("_start") + 1).drop("_pos", "_start", "_o")


def result_text(results: DataFrame) -> DataFrame:
    """Results with values as text (numbers in short form)."""
    return results.select("question_id", "rank", "status", F.transform("vals", value_text).alias("vals"))


def canonical_rows(results: DataFrame) -> DataFrame:
    """Each result row as an order-free key: its values' tagged texts, sorted.

    Numbers are rounded to 6 decimals and tagged apart from text, so a number
    never equals a text value.
    """
    tag = lambda v: F.when(v["n"].isNotNull(), F.concat(F.lit("N:"), F.format_string("%.6f", F.round(v["n"], 6)))).when(
        v["t"].isNotNull(), F.concat(F.lit("T:"), v["t"])).otherwise(F.lit("Z:"))
    return results.where(F.col("status") == "ok").select(
        "question_id", F.array_join(F.array_sort(F.transform("vals", tag)), "\u0001").alias("row_key")
    )


def compare_results(gold: DataFrame, pred: DataFrame, questions: DataFrame, gold_status: DataFrame | None = None,
                    pred_status: DataFrame | None = None) -> DataFrame:
    """Per question: gold status, predicted status and whether the answers agree.

    Answers agree when both statuses are the same error, or both are 'ok' and
    their rows are equal as multisets. Row multisets are compared with a
    signed count per (question, row key), so no result set is collected.

    A valid spec that matches no rows has no rows in ``gold`` or ``pred``; its
    status comes from ``gold_status`` or ``pred_status`` (question_id, status),
    which default to the statuses of the result rows.
    """
    g_status = (gold if gold_status is None else gold_status).groupBy("question_id").agg(F.first("status").alias("gold_status"))
    p_status = (pred if pred_status is None else pred_status).groupBy("question_id").agg(F.first("status").alias("pred_status"))
    signed = canonical_rows(gold).withColumn("_s", F.lit(1)).unionByName(
        canonical_rows(pred).withColumn("_s", F.lit(-1))
    )
    unequal = signed.groupBy("question_id", "row_key").agg(F.sum("_s").alias("_d")).where(F.col("_d") != 0).select(
        "question_id").distinct().withColumn("_diff", F.lit(True))
    j = questions.select("question_id").join(g_status, "question_id", "left").join(
        p_status, "question_id", "left").join(unequal, "question_id", "left")
    both_ok = (F.col("gold_status") == "ok") & (F.col("pred_status") == "ok")
    same_error = (F.col("gold_status") == F.col("pred_status")) & (F.col("gold_status") != "ok")
    match = F.coalesce(same_error | (both_ok & F.col("_diff").isNull()), F.lit(False))
    return j.select("question_id", "gold_status", "pred_status", match.alias("match"),
                    F.coalesce(same_error, F.lit(False)).alias("equal_error"))


def _last_per_column(conds: Column) -> Column:
    """Conditions keyed by column, the last duplicate winning, sorted by column."""
    items = F.transform(conds, lambda c, i: F.struct(as_int(c[0]).alias("col"), i.alias("i"),
                                                     c[1].alias("op"), c[2].alias("val")))
    kept = F.filter(items, lambda x: x["i"] == F.array_max(F.transform(F.filter(items, lambda y: y["col"].eqNullSafe(x["col"])),
                                                                      lambda y: y["i"])))
    return F.array_sort(F.transform(kept, lambda x: F.struct(x["col"].alias("col"), x["op"].alias("op"),
                                                             x["val"].alias("val"))))


def slot_flags(gold: DataFrame, pred: DataFrame) -> DataFrame:
    """Per question, whether each slot of the predicted spec equals the gold one.

    ``gold`` has ``question_id, sel, agg, conds, cond_conn_op``; ``pred`` the
    same columns prefixed ``p_``. A missing prediction is wrong on every
    slot. Condition columns, operators and values count as right only when
    the condition count is right; operators and values compare per column in
    column order.
    """
    j = gold.join(pred, "question_id", "left")
    has = F.col("p_sel").isNotNull()

    def agg_by_col(sel: str, agg: str) -> Column:
        return F.transform(F.array_sort(F.arrays_zip(F.col(sel).alias("c"), F.col(agg).alias("a"))), lambda x: x["a"])

    def col_set(arr: Column) -> Column:
        return F.array_sort(F.array_distinct(arr))

    g_cc = F.transform("conds", lambda c: as_int(c[0]))
    p_cc = F.transform("p_conds", lambda c: as_int(c[0]))
    g_last, p_last = _last_per_column(F.col("conds")), _last_per_column(F.col("p_conds"))
    cond_num = F.size("conds") == F.size("p_conds")
    flags = {
        "sel_num": F.size("sel") == F.size("p_sel"),
        "sel_col": col_set(F.col("sel")) == col_set(F.col("p_sel")),
        "sel_agg": agg_by_col("sel", "agg") == agg_by_col("p_sel", "p_agg"),
        "cond_num": cond_num,
        "cond_col": cond_num & (col_set(g_cc) == col_set(p_cc)),
        "cond_op": cond_num & (F.transform(g_last, lambda x: x["op"]) == F.transform(p_last, lambda x: x["op"])),
        "cond_val": cond_num & (F.transform(g_last, lambda x: x["val"]) == F.transform(p_last, lambda x: x["val"])),
        "conn": F.col("cond_conn_op") == F.col("p_cond_conn_op"),
    }
    cols = [F.coalesce(has & e, F.lit(False)).alias(k) for k, e in flags.items()]
    out = j.select("question_id", *cols)
    all_right = F.lit(True)
    for k in flags:
        all_right = all_right & F.col(k)
    return out.withColumn("all", all_right)


SLOTS = ["sel_num", "sel_col", "sel_agg", "cond_num", "cond_col", "cond_op", "cond_val", "conn", "all"]


def slot_accuracy(flags: DataFrame) -> DataFrame:
    """Share of questions right per slot, one row per slot."""
    row = flags.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col(s).cast("double")).alias(s) for s in SLOTS])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("slot"), F.col("n").alias("n"), F.col(s).alias("accuracy")) for s in SLOTS
    ])))
