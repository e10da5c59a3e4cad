"""DuckDB reference queries for the run reports. Tests compare job output against them."""

BATCHES_SQL = """
SELECT *, coalesce(isfinite(loss) AND batch_rows > 0, false) AS counted FROM (SELECT DISTINCT * FROM batch_logs)
"""

_WEIGHTED_MEANS_SQL = """
sum(loss * batch_rows) FILTER (counted) / sum(batch_rows) FILTER (counted) AS loss,
sum(correct) FILTER (counted) / sum(batch_rows) FILTER (counted AND correct IS NOT NULL) AS accuracy
"""

_EPOCH_MEANS_SQL = f"SELECT run_id, task, fold, epoch, phase, {_WEIGHTED_MEANS_SQL} FROM ({BATCHES_SQL}) WHERE counted GROUP BY ALL"

EPOCH_METRICS_SQL = f"""
SELECT run_id, fold, epoch, phase, count(*) FILTER (counted) AS batch_count,
       count(*) FILTER (NOT counted) AS skipped_count,
       coalesce(sum(batch_rows) FILTER (counted), 0)::BIGINT AS row_count, {_WEIGHTED_MEANS_SQL}
FROM ({BATCHES_SQL}) GROUP BY ALL
"""

LEARNING_CURVES_SQL = f"""
WITH scores AS (
    SELECT *, CASE WHEN task != 'house' THEN loss WHEN loss >= 0 THEN sqrt(loss) END AS score
    FROM ({_EPOCH_MEANS_SQL}) WHERE phase IN ('train', 'valid')
),
sides AS (
    SELECT run_id, task, fold, epoch, max(score) FILTER (phase = 'train') AS train_score,
           max(score) FILTER (phase = 'valid') AS valid_score
    FROM scores GROUP BY ALL
)
SELECT *, min(valid_score) OVER (PARTITION BY run_id, task, fold ORDER BY epoch) AS best_valid_score FROM sides
"""

POOLED_SUMMARY_SQL = f"""
SELECT run_id, count(*) AS point_count, avg(loss) AS mean_loss, stddev_pop(loss) AS std_loss,
       avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy
FROM ({_EPOCH_MEANS_SQL}) WHERE task = 'signal' AND phase = 'valid' GROUP BY run_id
"""

FINAL_SUMMARY_SQL = f"""
WITH scores AS (SELECT *, sqrt(greatest(loss, 0)) AS score FROM ({_EPOCH_MEANS_SQL}) WHERE task = 'house'),
finals AS (
    SELECT run_id, fold, epoch, t.score AS train_score, v.score AS valid_score
    FROM scores t JOIN scores v USING (run_id, fold, epoch) WHERE t.phase = 'train' AND v.phase = 'valid'
    QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id, fold)
)
SELECT run_id, count(*) AS fold_count, min(epoch) AS fewest_epochs,
       avg(train_score) AS train_log_rmse, avg(valid_score) AS valid_log_rmse
FROM finals GROUP BY run_id
"""

PLATEAU_SCHEDULE_SQL = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT run_id, fold, epoch, loss, row_number() OVER (PARTITION BY run_id, fold ORDER BY epoch) AS step
    FROM ({_EPOCH_MEANS_SQL}) WHERE task = 'equip' AND phase = 'valid'
),
walk(run_id, fold, step, epoch, valid_loss, best_loss, stalled_epochs, learning_rate) AS (
    SELECT DISTINCT run_id, fold, 0::BIGINT, 0::BIGINT, 0::DOUBLE, 'inf'::DOUBLE, 0, 0.001::DOUBLE FROM points
    UNION ALL
    SELECT run_id, fold, step, epoch, loss, if(better, loss, best_loss),
           if(better OR stalled_epochs = 50, 0, stalled_epochs + 1),
           if(NOT better AND stalled_epochs = 50, greatest(learning_rate * 0.1, 1e-8), learning_rate)
    FROM (
        SELECT p.*, best_loss, stalled_epochs, learning_rate, p.loss < best_loss * (1 - 1e-4) AS better
        FROM walk w JOIN points p ON p.run_id = w.run_id AND p.fold = w.fold AND p.step = w.step + 1
    )
)
SELECT * EXCLUDE (step) FROM walk WHERE step > 0
"""
