"""DuckDB reference SQL for the evaluation queries."""

_SCORES = """
SELECT run_name, true_class, [p1, p2, p3, p4, p5] AS p,
       list_position([p1, p2, p3, p4, p5], greatest(p1, p2, p3, p4, p5)) AS predicted_class
FROM run_scores WHERE true_class BETWEEN 1 AND 5"""

_PER_CLASS_METRICS = f"""
SELECT *, coalesce(2 * prec * recall / nullif(prec + recall, 0), 0) AS f1
FROM (SELECT run_name, label, count(*) FILTER (true_class = label) AS support,
             coalesce(avg((true_class = label)::INT) FILTER (predicted_class = label), 0) AS prec,
             coalesce(avg((predicted_class = label)::INT) FILTER (true_class = label), 0) AS recall
      FROM (SELECT *, unnest(list_distinct([true_class, predicted_class])) AS label
            FROM ({_SCORES}))
      GROUP BY run_name, label)"""

TRAINING_METRICS = f"""
SELECT run_name, row_count, accuracy, weighted_precision, weighted_recall, weighted_f1, log_loss
FROM (SELECT run_name, count(*) AS row_count, avg((true_class = predicted_class)::INT) AS accuracy,
             avg(-ln(greatest(p[true_class], pow(2, -52)))) AS log_loss
      FROM ({_SCORES}) GROUP BY run_name)
JOIN (SELECT run_name, weighted_avg(prec, support) AS weighted_precision,
             weighted_avg(recall, support) AS weighted_recall,
             weighted_avg(f1, support) AS weighted_f1
      FROM ({_PER_CLASS_METRICS}) GROUP BY run_name) USING (run_name)"""

LOG_LOSS = f"SELECT run_name, row_count, log_loss FROM ({TRAINING_METRICS})"

CLASSIFICATION_REPORT = f"""
WITH classes AS ({_PER_CLASS_METRICS}), runs AS ({TRAINING_METRICS})
SELECT run_name, label::VARCHAR AS entry, prec AS "precision", recall, f1, support FROM classes
UNION ALL
SELECT run_name, 'macro avg', avg(prec), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_name
UNION ALL
SELECT run_name, 'weighted avg', weighted_precision, weighted_recall, weighted_f1, row_count
FROM runs
UNION ALL
SELECT run_name, 'accuracy', NULL, NULL, accuracy, row_count FROM runs"""

CONFUSION_MATRIX = f"""
WITH scores AS ({_SCORES}),
grid AS (
    SELECT run_name, cell // 5 + 1 AS true_class, cell % 5 + 1 AS predicted_class
    FROM (SELECT run_name, unnest(range(25))::INT AS cell FROM scores GROUP BY run_name))
SELECT run_name, true_class, predicted_class, count(p) AS row_count,
       coalesce(count(p) / nullif(sum(count(p)) OVER (PARTITION BY run_name, true_class), 0), 0)
           AS share_of_true
FROM grid LEFT JOIN scores USING (run_name, true_class, predicted_class)
GROUP BY run_name, true_class, predicted_class"""

CALIBRATION_BY_RUN = f"""
SELECT run_name, least(floor(list_max(p) * 10), 9)::INT AS bin, count(*) AS row_count,
       avg(list_max(p)) AS mean_confidence, avg((true_class = predicted_class)::INT) AS accuracy
FROM ({_SCORES}) GROUP BY run_name, bin"""

# Compute each ordered class pair's AUC with the rank-sum formula, using only that pair's rows.
MULTICLASS_ROC_AUC = f"""
WITH scores AS ({_SCORES}),
contests AS (
    SELECT run_name, true_class, cell // 5 + 1 AS a, cell % 5 + 1 AS b, p[a] AS score
    FROM (SELECT *, unnest(range(25)) AS cell FROM scores)
    WHERE a != b AND true_class IN (a, b)),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_name, a, b ORDER BY score)
              + (count(*) OVER (PARTITION BY run_name, a, b, score) - 1) / 2 AS mean_rank
    FROM contests),
sums AS (
    SELECT run_name, count(*) FILTER (true_class = a) AS m, count(*) FILTER (true_class = b) AS n,
           sum(mean_rank) FILTER (true_class = a) AS rank_sum
    FROM ranked GROUP BY run_name, a, b HAVING m > 0 AND n > 0)
SELECT run_name, row_count, (count(m) // 2)::INT AS class_pairs,
       weighted_avg((rank_sum - m * (m + 1) / 2) / (m * n), m + n) AS roc_auc
FROM (SELECT run_name, count(*) AS row_count FROM scores GROUP BY run_name)
LEFT JOIN sums USING (run_name) GROUP BY run_name, row_count"""
