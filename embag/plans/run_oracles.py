"""Reference SQL (DuckDB dialect) stating what the run-log and result jobs return.

Views are named after the input tables (``loss_log``, ``eval_results``,
``train_configs``). The tests compare the Spark jobs against these queries.
"""

CLEAN_LOG_CTE = """
clean AS (
  SELECT * FROM (SELECT DISTINCT ON (log_id) * FROM loss_log ORDER BY log_id)
  WHERE loss IS NOT NULL AND NOT isnan(loss)
)"""

RUNNING_MEAN_LOSS = "WITH " + CLEAN_LOG_CTE + """
SELECT log_id, run_id, epoch, step,
       avg(loss) OVER (PARTITION BY run_id, epoch ORDER BY step, log_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mean_loss
FROM clean WHERE phase = 'train'"""

EPOCH_LOSS_SUMMARY = "WITH " + CLEAN_LOG_CTE + """
SELECT run_id, epoch, count(*) FILTER (WHERE phase = 'train')::BIGINT AS n_steps,
       avg(loss) FILTER (WHERE phase = 'train') AS train_loss,
       arg_min(loss, log_id) FILTER (WHERE phase = 'validation') AS val_loss
FROM clean GROUP BY run_id, epoch"""

# The best epoch at each validation epoch is the earliest epoch reaching the lowest
# loss so far; a run stops at the first epoch at least `patience` epochs past it.
EARLY_STOPPING_CTE = CLEAN_LOG_CTE + """,
val AS (
  SELECT run_id, epoch, arg_min(loss, log_id) AS loss FROM clean WHERE phase = 'validation' GROUP BY run_id, epoch
),
walk AS (
  SELECT a.run_id, a.epoch,
         (SELECT min(b.epoch) FROM val b WHERE b.run_id = a.run_id AND b.epoch <= a.epoch
            AND b.loss = (SELECT min(c.loss) FROM val c WHERE c.run_id = a.run_id AND c.epoch <= a.epoch)) AS best_at
  FROM val a
),
ends AS (
  SELECT run_id, min(epoch) FILTER (WHERE epoch - best_at >= {patience}) AS stop_epoch, max(epoch) AS last_val
  FROM walk GROUP BY run_id
),
stopping AS (
  SELECT w.run_id, w.best_at::INTEGER AS best_epoch, v.loss AS best_loss, w.epoch::INTEGER AS last_epoch,
         e.stop_epoch IS NOT NULL AS stopped
  FROM walk w JOIN ends e ON w.run_id = e.run_id AND w.epoch = coalesce(e.stop_epoch, e.last_val)
  JOIN val v ON v.run_id = w.run_id AND v.epoch = w.best_at
  UNION ALL
  SELECT run_id, NULL::INTEGER, NULL::DOUBLE, max(epoch) FILTER (WHERE phase = 'train')::INTEGER, false
  FROM clean WHERE run_id NOT IN (SELECT run_id FROM val) GROUP BY run_id
)"""

EARLY_STOPPING = "WITH " + EARLY_STOPPING_CTE.format(patience=5) + """
SELECT run_id, best_epoch, best_loss, last_epoch, stopped FROM stopping"""

RUN_REPORT = "WITH " + EARLY_STOPPING_CTE.format(patience=5) + """
SELECT r.result_id, r.run_id, r.config_id, r.acc, s.best_epoch, s.best_loss, s.last_epoch
FROM eval_results r LEFT JOIN stopping s ON r.run_id = s.run_id"""

WINNER_ORDER = "ORDER BY acc DESC, finished_at, result_id"

SELECT_BEST_MODEL = f"""
SELECT result_id, run_id, config_id, acc, model_dir FROM eval_results
WHERE acc IS NOT NULL AND NOT isnan(acc) {WINNER_ORDER} LIMIT 1"""

BEST_MODEL_PER_CONFIG = f"""
WITH cand AS (SELECT * FROM eval_results WHERE acc IS NOT NULL AND NOT isnan(acc)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY config_id {WINNER_ORDER}) AS r,
                  count(*) OVER (PARTITION BY config_id) AS n FROM cand)
SELECT c.config_id, c.epochs, c.max_len, r.result_id, r.run_id, r.acc, r.model_dir, r.n::BIGINT AS n_candidates
FROM ranked r JOIN train_configs c ON r.config_id = c.config_id WHERE r.r = 1"""

EVAL_RESULT_ROUNDTRIP = "SELECT result_id, run_id, model_dir, acc FROM eval_results"

LOG_RUN_METRICS = "WITH " + """
logs AS (SELECT DISTINCT ON (log_id) * FROM loss_log ORDER BY log_id)
SELECT run_id, phase AS step, 'CrossEntropyLoss' AS name, log_id AS ordinal, loss AS value
FROM logs WHERE loss IS NOT NULL
UNION ALL
SELECT run_id, 'evaluation', 'Accuracy', result_id, acc FROM eval_results WHERE acc IS NOT NULL
UNION ALL
SELECT run_id, 'evaluation', 'CrossEntropyLoss', result_id, loss FROM eval_results WHERE loss IS NOT NULL"""

COMPARE_AND_PROMOTE = f"""
SELECT result_id, run_id, acc, model_dir FROM eval_results
WHERE acc IS NOT NULL AND NOT isnan(acc) {WINNER_ORDER} LIMIT 1"""
