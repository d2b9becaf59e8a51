"""DuckDB SQL equivalents of the scoring jobs."""

_SCORED_CTE = """
margins AS (
    SELECT graduated AS label, 2 * gpa + 0.025::DOUBLE * admission_test - 0.5 * classes_missed - 5.5 AS margin
    FROM students WHERE isfinite(gpa) AND isfinite(admission_test) AND classes_missed IS NOT NULL),
scores AS (SELECT label, round(1 / (1 + exp(-least(greatest(margin, -20), 20))), 6) AS score FROM margins)"""

_THRESHOLD_COUNTS_CTE = f"""{_SCORED_CTE},
steps AS (
    SELECT score AS threshold, (sum(sum(label)) OVER falling)::BIGINT AS true_pos,
           (sum(sum(1 - label)) OVER falling)::BIGINT AS false_pos,
           nullif(sum(sum(label)) OVER (), 0) AS positives, nullif(sum(sum(1 - label)) OVER (), 0) AS negatives
    FROM scores GROUP BY score WINDOW falling AS (ORDER BY score DESC))"""

THRESHOLD_CURVES = f"""
WITH {_THRESHOLD_COUNTS_CTE}
SELECT threshold, true_pos, false_pos, true_pos / positives AS tpr, false_pos / negatives AS fpr,
       true_pos / (true_pos + false_pos) AS ppv
FROM steps"""

QUALITY_SUMMARY = f"""
WITH {_THRESHOLD_COUNTS_CTE},
ranked AS (
    SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank,
           least(greatest(score, 1e-11), 1 - 1e-11) AS given,
           least(greatest(avg(label) OVER (), 1e-11), 1 - 1e-11) AS rate
    FROM scores)
SELECT count(*) AS scored,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
       -avg(ln(if(label = 1, given, 1 - given))) AS log_loss,
       -avg(ln(if(label = 1, rate, 1 - rate))) AS baseline_log_loss,
       (SELECT threshold FROM steps WHERE positives + negatives > 0
        ORDER BY abs(true_pos * negatives - (negatives - false_pos) * positives), threshold DESC LIMIT 1)
           AS best_threshold
FROM ranked"""

CLASSIFICATION_REPORT = f"""
WITH {_SCORED_CTE},
judged AS (
    SELECT *, (score >= threshold)::INT AS prediction
    FROM (SELECT unnest([0.5, 0.58]::DOUBLE[]) AS threshold) CROSS JOIN (SELECT unnest([0, 1]) AS class_label)
    LEFT JOIN scores ON true)
SELECT threshold, class_label, count(*) FILTER (label = class_label) AS support,
       count(*) FILTER (prediction = class_label) AS predicted,
       count(*) FILTER (label = class_label AND prediction = class_label) AS correct,
       correct / nullif(predicted, 0) AS ppv, correct / nullif(support, 0) AS recall,
       2 * correct / nullif(support + predicted, 0) AS f1, avg((label = prediction)::INT) AS accuracy
FROM judged GROUP BY threshold, class_label"""
