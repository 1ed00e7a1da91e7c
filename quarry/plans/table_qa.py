"""Table question answering: catalog, questions, spec checks, execution and scoring.

Tables read from ``root``: ``table_catalog`` (table metadata, later ``seq``
wins), ``table_cells`` (long layout of every queried table), ``questions``
(with gold specs) and ``spec_predictions``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import specs as Q
from quarry.operators import tokens as T
from quarry.session import cut_lineage, read_table, scratch_path, write_report


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """Latest record per table id."""
    return Q.latest_catalog(read_table(spark, root, "table_catalog", ["id", "seq", "header", "types"]))


def cells(spark: SparkSession, root: str) -> DataFrame:
    return Q.distinct_cells(read_table(spark, root, "table_cells", ["table_id", "row_id", "col", "text", "num"]))


def questions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "questions", ["question_id", "split", "question", "table_id", "sql"])


def gold_specs(qs: DataFrame) -> DataFrame:
    """Gold spec of each question that has one, flattened."""
    return qs.where(F.col("sql").isNotNull()).select(
        "question_id", "table_id", F.col("sql.sel").alias("sel"), F.col("sql.agg").alias("agg"),
        F.col("sql.conds").alias("conds"), F.col("sql.cond_conn_op").alias("cond_conn_op"),
    )


def predicted_specs(spark: SparkSession, root: str, qs: DataFrame) -> DataFrame:
    """Predicted specs with their question's table."""
    p = read_table(spark, root, "spec_predictions", ["question_id", "sel", "agg", "cond_conn_op", "conds"])
    return p.join(qs.select("question_id", "table_id"), "question_id", "left")


LATEST_CATALOG_SQL = """
SELECT id, arg_max(seq, seq) AS seq, arg_max(header, seq) AS header, arg_max(types, seq) AS types,
       CAST(len(arg_max(header, seq)) AS INTEGER) AS n_cols
FROM table_catalog GROUP BY id
"""


def latest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One catalog record per table id, the later-loaded one winning."""
    return catalog(spark, root)


QUESTIONS_WITH_TABLE_SQL = f"""
SELECT q.question_id, q.split, q.question, q.table_id, c.header, c.n_cols
FROM questions q JOIN ({LATEST_CATALOG_SQL}) c ON q.table_id = c.id
"""


def questions_with_table(spark: SparkSession, root: str) -> DataFrame:
    """Questions whose table is in the catalog, with its headers and column count."""
    cat = catalog(spark, root).select(F.col("id").alias("table_id"), "header", "n_cols")
    return questions(spark, root).join(cat, "table_id").select(
        "question_id", "split", "question", "table_id", "header", "n_cols"
    )


def validate_specs(spark: SparkSession, root: str) -> DataFrame:
    """Status of every predicted spec before execution."""
    qs = questions(spark, root)
    return Q.spec_status(predicted_specs(spark, root, qs), catalog(spark, root)).select("question_id", "status")


def gold_results(spark: SparkSession, root: str) -> DataFrame:
    qs = questions(spark, root)
    st = Q.spec_status(gold_specs(qs), catalog(spark, root))
    return Q.execute_specs(st, cells(spark, root))


def run_spec_batch(spark: SparkSession, root: str) -> DataFrame:
    """Answer every gold spec against its own table's cells; result rows as text, or an error status."""
    return Q.result_text(gold_results(spark, root))


def single_table_query(spark: SparkSession, root: str, table_id: str | None = None,
                       spec: dict | None = None) -> DataFrame:
    """Run one spec against one table; rank is the result row's position.

    Without parameters it answers the gold spec of the first validation
    question against that question's table. The cells scan is filtered on the
    table id, which reaches the Parquet reader.
    """
    if table_id is None or spec is None:
        first = gold_specs(questions(spark, root).where(F.col("split") == "val")).orderBy("question_id").first()
        table_id = first["table_id"]
        spec = {"sel": list(first["sel"]), "agg": list(first["agg"]), "conds": [list(c) for c in first["conds"]],
                "cond_conn_op": first["cond_conn_op"]}
    one = spark.createDataFrame(
        [(0, table_id, spec["sel"], spec["agg"], spec["conds"], spec["cond_conn_op"])],
        "question_id long, table_id string, sel array<int>, agg array<int>, conds array<array<string>>, "
        "cond_conn_op int",
    )
    cat = catalog(spark, root).where(F.col("id") == table_id)
    tab = cells(spark, root).where(F.col("table_id") == table_id)
    res = Q.result_text(Q.execute_specs(Q.spec_status(one, cat), tab))
    return res.select("rank", "status", "vals")


def _val_questions(spark: SparkSession, root: str) -> DataFrame:
    """Validation questions whose table is in the catalog."""
    cat = catalog(spark, root).select(F.col("id").alias("table_id"))
    return questions(spark, root).where(F.col("split") == "val").join(cat, "table_id", "left_semi")


def slot_flags(spark: SparkSession, root: str) -> DataFrame:
    qs = _val_questions(spark, root)
    gold = gold_specs(qs).drop("table_id")
    pred = read_table(spark, root, "spec_predictions", ["question_id", "sel", "agg", "cond_conn_op", "conds"]).select(
        "question_id", *[F.col(c).alias(f"p_{c}") for c in ["sel", "agg", "conds", "cond_conn_op"]]
    )
    return Q.slot_flags(gold, pred)


def slot_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per-slot and whole-form accuracy of predicted specs on validation questions."""
    return Q.slot_accuracy(slot_flags(spark, root))


def execution_comparison(spark: SparkSession, root: str) -> DataFrame:
    qs = _val_questions(spark, root)
    cat = catalog(spark, root)
    c = cells(spark, root)
    pred_specs = read_table(spark, root, "spec_predictions", ["question_id", "sel", "agg", "cond_conn_op", "conds"]).join(
        qs.select("question_id", "table_id"), "question_id")
    # Gold and predicted specs go through one executor pass, told apart by the key's lowest bit.
    both = gold_specs(qs).withColumn("question_id", F.col("question_id") * 2).unionByName(
        pred_specs.withColumn("question_id", F.col("question_id") * 2 + 1))
    # Statuses and answers are read several times below; materialise each once.
    status = cut_lineage(Q.spec_status(both, cat))
    res = cut_lineage(Q.execute_specs(status, c))

    def side(df: DataFrame, lowest_bit: int) -> DataFrame:
        return df.where(F.col("question_id") % 2 == lowest_bit).withColumn(
            "question_id", F.floor(F.col("question_id") / 2).cast("long"))

    status = status.select("question_id", "status")
    return Q.compare_results(side(res, 0), side(res, 1), qs, side(status, 0), side(status, 1))


def execution_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per validation question: gold and predicted status and whether their results agree."""
    return execution_comparison(spark, root).select("question_id", "gold_status", "pred_status", "match")


def table_qa_eval_job(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Logical-form and execution accuracy of predicted specs on validation questions.

    Writes the one-row report as JSON under ``report_dir`` (a fresh folder in
    the shared checkpoint area when not given) and returns it.
    """
    flags = slot_flags(spark, root).select("question_id", F.col("all").alias("lf"))
    ex = execution_comparison(spark, root)
    j = ex.join(flags, "question_id", "left")
    report = j.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.coalesce(F.col("lf"), F.lit(False)).cast("double")).alias("logic_form_accuracy"),
        F.avg(F.col("match").cast("double")).alias("execution_accuracy"),
        F.count_if(F.col("equal_error")).alias("equal_errors"),
    )
    out = report_dir or scratch_path(spark, "qa-eval-report")
    report.coalesce(1).write.mode("overwrite").json(os.path.join(out, "report"))
    return spark.read.schema(report.schema).json(os.path.join(out, "report"))


# --- Question tokens and slot targets ----------------------------------------


CHAR_TOKENS_SQL = f"""
SELECT 'question' AS kind, CAST(question_id AS VARCHAR) AS id, CAST(NULL AS INTEGER) AS col,
       list_concat(['<BEG>'], string_split(question, ''), ['<END>']) AS tokens FROM questions
UNION ALL
SELECT 'header', id, CAST(i - 1 AS INTEGER), string_split(header[i], '')
FROM ({LATEST_CATALOG_SQL}) c, generate_series(1, len(c.header)) g(i)
"""


def char_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Code-point tokens of every question (framed) and every header name."""
    return T.char_tokens(questions(spark, root), catalog(spark, root))


def embed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """A 300-value vector per question token, zeros for marks and unknown tokens."""
    vec = read_table(spark, root, "char_vectors", ["token", "vector"])
    return T.embed_tokens(questions(spark, root), vec)


VALUE_SPANS_SQL = """
WITH c AS (SELECT question_id, question, unnest(sql.conds) AS c, generate_subscripts(sql.conds, 1) - 1 AS cond
           FROM questions WHERE sql IS NOT NULL),
v AS (SELECT question_id, question, CAST(cond AS INTEGER) AS cond, c[3] AS value, strpos(question, c[3]) AS p0 FROM c)
SELECT question_id, cond, value, coalesce(length(value) > 0 AND p0 > 0, false) AS found,
       CASE WHEN coalesce(length(value) > 0 AND p0 > 0, false)
            THEN list_concat([0], CAST(range(p0, p0 + length(value)) AS INTEGER[]), [CAST(length(question) + 1 AS INTEGER)])
       END AS span
FROM v
"""


def value_spans(spark: SparkSession, root: str) -> DataFrame:
    """Character span of each gold condition value in its question."""
    return T.value_spans(questions(spark, root))


def slot_labels(spark: SparkSession, root: str) -> DataFrame:
    """Slot targets of each gold spec whose table is known."""
    return T.slot_labels(questions(spark, root), catalog(spark, root))


PAD_BATCHES_SQL = """
WITH t AS (SELECT question_id, list_concat(['<BEG>'], string_split(question, ''), ['<END>']) AS tokens,
                  (row_number() OVER (ORDER BY question_id) - 1) // 64 AS batch FROM questions),
w AS (SELECT *, CAST(len(tokens) AS INTEGER) AS length, max(len(tokens)) OVER (PARTITION BY batch) AS wmax FROM t)
SELECT question_id, CAST(batch AS BIGINT) AS batch, length,
       list_concat(tokens, CAST(list_transform(range(wmax - length), lambda x: '') AS VARCHAR[])) AS padded
FROM w
"""


def pad_batches(spark: SparkSession, root: str, batch_size: int = 64) -> DataFrame:
    """Questions in batches of 64 by id, token lists padded to the batch's longest."""
    return T.pad_batches(questions(spark, root), batch_size)


HEAD_ROWS_SQL = """
SELECT split, CAST(rank AS INTEGER) AS rank, question_id FROM (
  SELECT split, question_id, row_number() OVER (PARTITION BY split ORDER BY question_id) AS rank FROM questions)
WHERE rank <= 1000
"""


def head_rows(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The first ``n`` questions of each split by id."""
    return T.head_rows(questions(spark, root), n)


# --- Learning specs ------------------------------------------------------------


def spec_frames(spark: SparkSession, root: str):
    """Question and column feature frames, checkpointed once for every slot model, and the tables' cells."""
    from quarry.learn import spec_model as SM

    qf = cut_lineage(SM.question_frame(questions(spark, root), catalog(spark, root)))
    cf = cut_lineage(SM.column_frame(qf, cells(spark, root)))
    return qf, cf, cells(spark, root)


def _logic_form_accuracy(pred: DataFrame, qf_val: DataFrame) -> float:
    gold = gold_specs(qf_val).drop("table_id")
    p = pred.select("question_id", *[F.col(c).alias(f"p_{c}") for c in ["sel", "agg", "conds", "cond_conn_op"]])
    acc = Q.slot_accuracy(Q.slot_flags(gold, p)).where(F.col("slot") == "all").first()
    return float(acc["accuracy"]) if acc and acc["accuracy"] is not None else 0.0


def fit_spec_model(spark: SparkSession, root: str, candidates=((25, 1e-3), (80, 1e-3)), model_dir: str | None = None):
    """Fit the slot models for each (iterations, regularisation) candidate on training questions,
    keep the one with the best validation logic-form accuracy and save it.

    Returns (models, frames, report, path).
    """
    from quarry.learn import spec_model as SM
    from quarry.learn import value_pointer as VP

    frames = qf, cf, cell_rows = spec_frames(spark, root)
    train_q, train_c = qf.where(F.col("split") == "train"), cf.where(F.col("split") == "train")
    val_q = qf.where(F.col("split") == "val")
    values = VP.fit_values(train_q, cell_rows)
    best = None
    report = []
    for iters, reg in candidates:
        models = SM.fit_slots(train_q, train_c, iters, reg) | values
        pred = _predict(models, frames, "val")
        lf = _logic_form_accuracy(pred, val_q)
        report.append({"max_iter": iters, "reg": reg, "val_logic_form_accuracy": lf})
        if best is None or lf > best[0]:
            best = (lf, models)
    path = model_dir or scratch_path(spark, "spec-model")
    SM.save_models(best[1], path)
    return best[1], frames, report, path


def _predict(models, frames, split: str) -> DataFrame:
    from quarry.learn import spec_model as SM
    from quarry.learn import value_pointer as VP

    qf, cf, cell_rows = frames
    q, c = qf.where(F.col("split") == split), cf.where(F.col("split") == split)
    scores = cut_lineage(SM.slot_scores(models, q, c))
    return SM.decode_specs(scores, c, q, VP.predict_values(models, SM.top_k_columns(scores, "cond_num", "cond_col"), q, cell_rows))


def predict_specs(spark: SparkSession, root: str) -> DataFrame:
    """Predicted spec of every validation question with a known table."""
    models, frames, _, _ = fit_spec_model(spark, root, candidates=((40, 1e-3),))
    return _predict(models, frames, "val")


def table_qa_predict_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Learn specs, keep the best model on validation, reload it and write test predictions as JSON lines.

    Writes ``report`` (validation logic-form accuracy per candidate and
    per slot for the chosen model) and ``predictions`` (JSON lines, non-ASCII
    kept) under ``out_dir``.
    """
    from quarry.learn import spec_model as SM

    out = out_dir or scratch_path(spark, "qa-predict")
    _, frames, report, path = fit_spec_model(spark, root, model_dir=os.path.join(out, "model"))
    models = SM.load_models(path)
    val_pred = _predict(models, frames, "val")
    qf_val = frames[0].where(F.col("split") == "val")
    p = val_pred.select("question_id", *[F.col(c).alias(f"p_{c}") for c in ["sel", "agg", "conds", "cond_conn_op"]])
    slots = {r["slot"]: r["accuracy"] for r in Q.slot_accuracy(Q.slot_flags(gold_specs(qf_val).drop("table_id"), p)).collect()}
    write_report(spark, os.path.join(out, "report"), {"candidates": report, "chosen_validation_slots": slots})
    test = _predict(models, frames, "test")
    test.write.mode("overwrite").json(os.path.join(out, "predictions"))
    schema = "question_id bigint, sel array<int>, agg array<int>, cond_conn_op int, conds array<array<string>>"
    return spark.read.schema(schema).json(os.path.join(out, "predictions"))


def score_with_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Test predictions of the saved best model after reloading; they must equal those before saving."""
    from quarry.learn import spec_model as SM

    models, frames, _, path = fit_spec_model(spark, root)
    before = _predict(models, frames, "test")
    after = _predict(SM.load_models(path), frames, "test")
    cols = ["question_id", "sel", "agg", "cond_conn_op", "conds"]
    diff = before.select(*cols).exceptAll(after.select(*cols)).count() + after.select(*cols).exceptAll(
        before.select(*cols)).count()
    if diff:
        raise AssertionError(f"reloaded model differs on {diff} rows")
    return after


def _val_scores(spark: SparkSession, root: str):
    """Models fitted on training questions, the slot scores of validation questions, and the frames of both."""
    from quarry.learn import spec_model as SM

    models, (qf, cf, cell_rows), _, _ = fit_spec_model(spark, root, candidates=((40, 1e-3),))
    q, c = qf.where(F.col("split") == "val"), cf.where(F.col("split") == "val")
    return models, cut_lineage(SM.slot_scores(models, q, c)), q, c, cell_rows


def decode_specs(spark: SparkSession, root: str) -> DataFrame:
    """Specs of validation questions decoded from the long slot-score table."""
    from quarry.learn import spec_model as SM
    from quarry.learn import value_pointer as VP

    models, scores, q, c, cell_rows = _val_scores(spark, root)
    return SM.decode_specs(scores, c, q, VP.predict_values(models, SM.top_k_columns(scores, "cond_num", "cond_col"), q, cell_rows))


def top_k_columns(spark: SparkSession, root: str) -> DataFrame:
    """The k best selected-column candidates per validation question, k from the count slot."""
    from quarry.learn import spec_model as SM

    return SM.top_k_columns(_val_scores(spark, root)[1])


def slot_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per slot, the loss of validation scores against gold specs: six cross-entropies and two weighted column losses."""
    from quarry.learn import spec_model as SM
    from quarry.learn import value_pointer as VP

    models, scores, q, _, cell_rows = _val_scores(spark, root)
    return SM.slot_loss(scores, q).unionByName(VP.value_loss(models, q, cell_rows))


def learned_values(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Condition values of validation questions as learned from training questions, beside the longest-match rule.

    One row per question and gold condition column: the last condition's value (gold), the text that the model
    points to, the longest cell text of the column found in the question (rule), and whether each equals gold.
    Writes the model and ``report`` with both accuracies under ``out_dir``.
    """
    from quarry.learn import spec_model as SM
    from quarry.learn import value_pointer as VP

    out = out_dir or scratch_path(spark, "values")
    qf, cell_rows = cut_lineage(SM.question_frame(questions(spark, root), catalog(spark, root))), cells(spark, root)
    models = VP.fit_values(qf.where(F.col("split") == "train"), cell_rows)
    SM.save_models(models, os.path.join(out, "model"))
    val = qf.where(F.col("split") == "val")
    gold = VP.gold_values(val)
    found = VP.predict_values(models, gold, val, cell_rows).withColumnRenamed("value", "predicted")
    rule = SM.value_matches(val, cell_rows).select("question_id", F.col("col").cast("int").alias("col"), F.col("best_value").alias("rule"))
    equal = lambda name: F.coalesce(F.col(name) == F.col("gold"), F.lit(False))
    rows = cut_lineage(gold.join(found, ["question_id", "col"], "left").join(rule, ["question_id", "col"], "left").select(
        "question_id", "col", "gold", "predicted", "rule", equal("predicted").alias("correct"), equal("rule").alias("rule_correct")))
    share = rows.agg(*(F.avg(F.col(c).cast("double")).alias(c) for c in ("correct", "rule_correct")), F.count("*").alias("values")).first()
    write_report(spark, os.path.join(out, "report"), share.asDict())
    return rows


def embed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Id mode of token embedding: 0 unknown, 1 begin, 2 end, else 3 + the token's code-point rank."""
    vec = read_table(spark, root, "char_vectors", ["token"])
    return T.token_ids(questions(spark, root), vec)


SPEC_VALUE_CANDIDATES_SQL = """
WITH c AS (SELECT DISTINCT table_id, col, text FROM table_cells WHERE text IS NOT NULL AND length(text) > 0),
m AS (SELECT q.question_id, q.split, q.question, q.sql IS NOT NULL AS has_gold, c.col, c.text
      FROM questions q JOIN c ON c.table_id = q.table_id WHERE strpos(q.question, c.text) > 0),
g AS (SELECT DISTINCT question_id, CAST(cc[1] AS INTEGER) AS col, cc[3] AS value
      FROM (SELECT question_id, unnest(sql.conds) AS cc FROM questions WHERE sql IS NOT NULL)
      WHERE regexp_full_match(cc[1], '[+-]?[0-9]+'))
SELECT m.question_id, m.split, CAST(m.col AS INTEGER) AS col,
       CAST(row_number() OVER (PARTITION BY m.question_id, m.col
                               ORDER BY length(m.text) DESC, strpos(m.question, m.text)) AS INTEGER) AS rank,
       m.text AS value, CAST(strpos(m.question, m.text) AS INTEGER) AS start,
       CAST(length(m.text) AS INTEGER) AS length,
       CASE WHEN m.has_gold THEN g.question_id IS NOT NULL END AS is_gold
FROM m LEFT JOIN g ON g.question_id = m.question_id AND g.col = m.col AND g.value = m.text
"""


def spec_value_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Ranked candidate condition values per (question, column) with gold labels.

    Candidates are the cell values of each column of the question's table that
    occur in the question (see ``spec_model.value_candidates``); ``is_gold``
    tells whether a gold condition on that column has that value, null for
    questions without a gold spec. A value learner trains on these rows.
    """
    from quarry.learn import spec_model as SM

    qs = questions(spark, root)
    cands = SM.value_candidates(qs, cells(spark, root))
    gold = gold_specs(qs).select("question_id", F.explode("conds").alias("c")).select(
        "question_id", Q.as_int(F.col("c")[0]).alias("col"), F.col("c")[2].alias("value")).distinct().withColumn(
        "_g", F.lit(True))
    labelled = qs.select("question_id", "split", F.col("sql").isNotNull().alias("_has_gold"))
    out = cands.join(gold, ["question_id", "col", "value"], "left").join(labelled, "question_id")
    return out.select("question_id", "split", "col", "rank", "value", "start", "length",
                      F.when(F.col("_has_gold"), F.coalesce("_g", F.lit(False))).alias("is_gold"))
