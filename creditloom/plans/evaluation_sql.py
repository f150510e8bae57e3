"""DuckDB reference SQL for metrics, costs and decisions, written directly from the definitions."""

from creditloom.plans.layout_sql import melt_sql

_SCORE_NAMES = ["ext_source_1", "ext_source_2", "ext_source_3"]

# Cumulative counts at or below each row's score. The left join keeps a row for all-null scores.
_PLACED = f"""
    SELECT column_name AS score_name, target, value,
           count(*) OVER at_or_below AS n_rejected,
           sum(target) OVER at_or_below AS tp,
           sum(1 - target) OVER whole - sum(1 - target) OVER at_or_below AS safer_repaid,
           sum(1 - target) OVER (PARTITION BY column_name, value) AS tied_repaid
    FROM unnest({_SCORE_NAMES}) names(column_name)
    LEFT JOIN (FROM ({melt_sql("application_train", _SCORE_NAMES, "DOUBLE", "target")})
               WHERE value IS NOT NULL) USING (column_name)
    WINDOW whole AS (PARTITION BY column_name),
           at_or_below AS (PARTITION BY column_name ORDER BY value)"""

ROC_AUC = f"""
    SELECT score_name,
           count(*) FILTER (target = 1) AS n_defaults, count(*) FILTER (target = 0) AS n_repaid,
           sum(safer_repaid + tied_repaid / 2) FILTER (target = 1)
               / nullif(n_defaults * n_repaid, 0) AS auc
    FROM ({_PLACED}) GROUP BY score_name"""

AVERAGE_PRECISION = f"""
    SELECT score_name, count(value) AS n_rows, count(*) FILTER (target = 1) AS n_defaults,
           avg(tp / n_rejected) FILTER (target = 1) AS average_precision
    FROM ({_PLACED}) GROUP BY score_name"""

ROC_PR_CURVE = """
    SELECT DISTINCT ext_source_2 AS cutoff,
           (sum(target) OVER (ORDER BY ext_source_2))::BIGINT AS tp,
           (sum(1 - target) OVER (ORDER BY ext_source_2))::BIGINT AS fp,
           tp / nullif(sum(target) OVER (), 0) AS recall,
           fp / nullif(sum(1 - target) OVER (), 0) AS false_positive_rate,
           tp / (tp + fp) AS precision
    FROM application_train WHERE ext_source_2 IS NOT NULL"""


def _confusion_matrix_sql(by: str = "") -> str:
    """Build SQL for confusion matrix counts and amounts per threshold; decimals keep ties exact."""
    return f"""
        SELECT {by} grid_index::INT AS grid_index, threshold,
               count(*) FILTER (target = 0 AND NOT rejected) AS tn,
               count(*) FILTER (target = 0 AND rejected) AS fp,
               count(*) FILTER (target = 1 AND NOT rejected) AS fn,
               count(*) FILTER (target = 1 AND rejected) AS tp,
               coalesce(sum(annuity) FILTER (target = 0 AND NOT rejected), 0)::DOUBLE AS annuity_tn,
               coalesce(sum(annuity) FILTER (target = 0 AND rejected), 0)::DOUBLE AS annuity_fp,
               coalesce(sum(credit) FILTER (target = 1 AND NOT rejected), 0)::DOUBLE AS credit_fn,
               coalesce(sum(credit) FILTER (target = 1 AND rejected), 0)::DOUBLE AS credit_tp
        FROM (SELECT grid_index, 0.01e0 + grid_index * (0.98e0 / 299) AS threshold, target,
                     coalesce(organization_type, 'nan') AS segment,
                     amt_annuity::DECIMAL(30, 6) AS annuity, amt_credit::DECIMAL(30, 6) AS credit,
                     1 - ext_source_2 >= threshold AS rejected
              FROM range(300) grid(grid_index)
              LEFT JOIN application_train ON ext_source_2 IS NOT NULL)
        GROUP BY ALL"""


_CURVE = f"""
    SELECT grid_index, threshold, tn, fp, fn, tp,
           24 * annuity_fp AS custo_fp, 0.8e0 * credit_fn AS custo_fn,
           custo_fp + custo_fn AS prejuizo_total,
           tp / (tp + fp + 1e-9) AS precision, tp / (tp + fn + 1e-9) AS recall,
           2 * precision * recall / (precision + recall + 1e-9) AS f1
    FROM ({_confusion_matrix_sql()})"""

COST_CURVE = f"""
    SELECT *, (SELECT count(*) FROM application_train
               WHERE (target = 0 AND amt_annuity IS NULL AND 1 - ext_source_2 >= threshold)
                  OR (target = 1 AND amt_credit IS NULL AND 1 - ext_source_2 < threshold)
              ) AS n_unpriced
    FROM ({_CURVE})"""

OPTIMAL_THRESHOLD = f"{_CURVE} ORDER BY prejuizo_total, grid_index LIMIT 1"

CONFUSION_AT_OPTIMUM = f"""
    WITH best AS MATERIALIZED (
        FROM ({_confusion_matrix_sql()}) ORDER BY 24 * annuity_fp + 0.8e0 * credit_fn, grid_index LIMIT 1)
    SELECT 0 AS target, 0 AS predicted, 'TN' AS outcome, tn AS n_rows, 24 * annuity_tn AS amount,
           threshold FROM best
    UNION ALL SELECT 0, 1, 'FP', fp, 24 * annuity_fp, threshold FROM best
    UNION ALL SELECT 1, 0, 'FN', fn, 0.8e0 * credit_fn, threshold FROM best
    UNION ALL SELECT 1, 1, 'TP', tp, credit_tp, threshold FROM best"""

COST_ASSUMPTION_SENSITIVITY = f"""
    SELECT DISTINCT ON (recovery_pct, term_months) recovery_pct, term_months, grid_index, threshold,
           term_months * annuity_fp + (1 - recovery_pct / 100) * credit_fn AS prejuizo_total,
           (1 - recovery_pct / 100) * (credit_fn + credit_tp) AS approve_all_loss,
           approve_all_loss - prejuizo_total AS saving
    FROM (SELECT *, unnest([6, 12, 24, 36]) AS term_months
          FROM (SELECT *, unnest([0, 10, 20, 30, 40, 50]) AS recovery_pct FROM ({_confusion_matrix_sql()})))
    ORDER BY recovery_pct, term_months, prejuizo_total, grid_index"""

SEGMENT_THRESHOLDS = f"""
    WITH losses AS MATERIALIZED (
        SELECT segment, tn + fp + fn + tp AS n_rows, grid_index, threshold,
               24 * annuity_fp + 0.8e0 * credit_fn AS prejuizo_total
        FROM ({_confusion_matrix_sql(by="segment,")}) WHERE n_rows > 0)
    FROM (SELECT DISTINCT ON (segment) * FROM losses ORDER BY segment, prejuizo_total, grid_index)
    JOIN (SELECT segment, prejuizo_total AS loss_at_overall FROM losses
          WHERE grid_index = (SELECT grid_index FROM ({OPTIMAL_THRESHOLD}))) USING (segment)"""

RISK_AND_DECISION = """
    1 - ext_source_2 AS risk,
    CASE WHEN risk > 0.931e0 THEN 'BLOQUEAR'
         WHEN risk >= 0.8e0 * 0.931e0 OR risk IS NULL THEN 'REVISAR'
         ELSE 'APROVAR' END AS decision"""

DECISION_BANDS = f"SELECT sk_id_curr, {RISK_AND_DECISION} FROM application_test"

DECISION_SUMMARY = f"""
    SELECT decision, count(sk_id_curr) AS n_rows,
           100 * n_rows / (SELECT nullif(count(*), 0) FROM application_test) AS pct
    FROM unnest(['APROVAR', 'REVISAR', 'BLOQUEAR']) labels(decision)
    LEFT JOIN ({DECISION_BANDS}) USING (decision) GROUP BY decision"""

SCORED_PREVIEW = f"""
    SELECT (row_number() OVER (ORDER BY received_at, intake_id))::INT AS arrival_no, intake_id,
           sk_id_curr, amt_income_total, amt_credit, amt_annuity, {RISK_AND_DECISION}
    FROM (SELECT DISTINCT * FROM application_intake) QUALIFY arrival_no <= 25"""
