"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing them.

Each statement reads the tables as views under their own names and is
written the direct, single-machine way: window functions over whole groups,
range joins, pair counts.  The Spark jobs compute the same results with
scalable plans; the tests compare the two.
"""

from __future__ import annotations

# Shared WITH-clause fragments --------------------------------------------------

STATE = """st AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY sbsc_id ORDER BY updated_at DESC,
           (sbsc_end_dt IS NOT NULL) DESC, lower(trim(status)) DESC, status DESC) AS rn
    FROM (SELECT DISTINCT * FROM subscriptions) s) WHERE rn = 1)"""

DATES = """fd AS (SELECT CAST(x AS DATE) AS feature_date
  FROM generate_series(DATE '2026-08-05', DATE '2026-12-23', INTERVAL 7 DAY) t(x))"""

LABELS = STATE + """,
""" + DATES + """,
lab AS (
  SELECT sbsc_id, feature_date, user_id, prod_id,
         CASE WHEN sbsc_end_dt - feature_date BETWEEN 1 AND 7 THEN 1 ELSE 0 END AS label
  FROM st, fd
  WHERE start_dt <= feature_date AND (sbsc_end_dt IS NULL OR sbsc_end_dt > feature_date)
    AND feature_date + 7 <= DATE '2026-12-31')"""

PAYMENTS = """pay AS (
  SELECT DISTINCT ON (payment_id) payment_id, user_id, prod_id,
         CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS d, lower(trim(status)) AS status,
         amount, coupon_amt
  FROM payments)"""

LOGS = """lg AS (
  SELECT DISTINCT ON (log_id) log_id, lower(user_id) AS uk,
         CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS d,
         CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS rd,
         regexp_replace(regexp_extract(lower(page), '^[^?]*', 0), '(.)/+$', '\\1') AS path,
         lower(nfc_normalize(search_query)) AS q
  FROM web_logs WHERE user_id IS NOT NULL),
flg AS (
  SELECT log_id, uk, d, rd,
         path = '/subscription/cancel' AS is_visit,
         path = '/faq/cancel' AS is_faq,
         path = '/search' AND coalesce(q LIKE '%cancel%' OR q LIKE '%해지%', false) AS is_search
  FROM lg)"""

PLAN = """pc AS (
  SELECT DISTINCT ON (change_id) change_id, user_id, prod_id,
         CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS d,
         coalesce(from_tier IS NOT NULL AND from_tier <> to_tier, false) AS is_switch,
         coalesce(from_tier IS NOT NULL AND from_tier <> to_tier AND to_tier < from_tier, false)
           AS is_down
  FROM plan_changes)"""

PAY_FEATS = """pf AS (
  SELECT l.sbsc_id, l.feature_date,
    count(p.payment_id) FILTER (WHERE p.status = 'fail' AND l.feature_date - p.d < 14) AS fail_cnt_14d,
    count(p.payment_id) FILTER (WHERE p.status = 'success' AND l.feature_date - p.d < 14) AS succ_cnt_14d,
    coalesce(sum(p.coupon_amt) FILTER (WHERE p.status = 'success' AND l.feature_date - p.d < 14), 0)
      AS coupon_amt_14d,
    coalesce(sum(p.amount) FILTER (WHERE p.status = 'refund' AND l.feature_date - p.d < 14), 0)
      AS refund_amt_14d,
    avg(p.amount) FILTER (WHERE p.status = 'success' AND l.feature_date - p.d < 14) AS avg_amt_14d,
    count(p.payment_id) FILTER (WHERE p.status = 'fail') AS fail_cnt_30d,
    count(p.payment_id) FILTER (WHERE p.status = 'success') AS succ_cnt_30d,
    coalesce(sum(p.coupon_amt) FILTER (WHERE p.status = 'success'), 0) AS coupon_amt_30d,
    coalesce(sum(p.amount) FILTER (WHERE p.status = 'refund'), 0) AS refund_amt_30d,
    avg(p.amount) FILTER (WHERE p.status = 'success') AS avg_amt_30d
  FROM lab l LEFT JOIN pay p ON p.user_id = l.user_id AND p.prod_id = l.prod_id
       AND l.feature_date - p.d >= 0 AND l.feature_date - p.d < 30
  GROUP BY 1, 2)"""

PLAN_FEATS = """plf AS (
  SELECT l.sbsc_id, l.feature_date,
    count(c.change_id) FILTER (WHERE c.is_switch AND l.feature_date - c.d < 14) AS switch_cnt_14d,
    CAST(coalesce(bool_or(c.is_down) FILTER (WHERE c.is_switch AND l.feature_date - c.d < 14), false) AS INT)
      AS downgraded_14d,
    count(c.change_id) FILTER (WHERE c.is_switch) AS switch_cnt_30d,
    CAST(coalesce(bool_or(c.is_down) FILTER (WHERE c.is_switch), false) AS INT) AS downgraded_30d
  FROM lab l LEFT JOIN pc c ON c.user_id = l.user_id AND c.prod_id = l.prod_id
       AND l.feature_date - c.d >= 0 AND l.feature_date - c.d < 30
  GROUP BY 1, 2)"""

BEH_FEATS = """bf AS (
  SELECT l.sbsc_id, l.feature_date,
    count(g.log_id) FILTER (WHERE g.is_visit) AS cancel_page_visit_14d,
    count(g.log_id) FILTER (WHERE g.is_faq) AS faq_cancel_views_14d,
    count(g.log_id) FILTER (WHERE g.is_search) AS cancel_keyword_search_14d
  FROM lab l LEFT JOIN flg g ON g.uk = lower(l.user_id)
       AND l.feature_date - g.d >= 0 AND l.feature_date - g.d < 14
  GROUP BY 1, 2)"""

SCORES = """sc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, prod_id, feature_date, model_version
                                 ORDER BY scored_at DESC, id DESC) AS rn
    FROM scored_events WHERE score IS NOT NULL) WHERE rn = 1)"""

BACKTEST = STATE + """,
""" + SCORES + """,
bt AS (
  SELECT s.id, s.user_id, s.prod_id, s.feature_date, s.model_version, s.score,
         CASE WHEN EXISTS (SELECT 1 FROM st WHERE st.user_id = s.user_id AND st.prod_id = s.prod_id
                           AND st.sbsc_end_dt - s.feature_date BETWEEN 1 AND 7) THEN 1 ELSE 0 END
           AS label
  FROM sc s WHERE s.feature_date <= DATE '2026-12-24')"""


def _curve(group: str, source: str = "bt") -> str:
    """Exact ROC-AUC and average precision per group from per-score counts."""
    return f"""ps AS (
  SELECT {group}, score, sum(label) AS p, count(*) - sum(label) AS n FROM {source} GROUP BY ALL),
run AS (
  SELECT *, sum(p) OVER w AS tp, sum(n) OVER w AS fp,
         sum(p) OVER (PARTITION BY {group}) AS tot_p, sum(n) OVER (PARTITION BY {group}) AS tot_n
  FROM ps WINDOW w AS (PARTITION BY {group} ORDER BY score DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
curve AS (
  SELECT {group}, CAST(max(tot_p) + max(tot_n) AS BIGINT) AS n, CAST(max(tot_p) AS BIGINT) AS positives,
         CAST(max(tot_n) AS BIGINT) AS negatives,
         CASE WHEN max(tot_p) > 0 AND max(tot_n) > 0
              THEN sum(p * (tot_n - fp + n / 2.0)) / (max(tot_p) * max(tot_n)) END AS roc_auc,
         CASE WHEN max(tot_p) > 0 THEN sum(CASE WHEN p > 0 THEN (p / tot_p) * tp / (tp + fp) END) END
           AS pr_auc
  FROM run GROUP BY ALL)"""


def _patk(group: str, source: str = "bt", k: int = 10, ties: str = "id DESC") -> str:
    return f"""pk AS (
  SELECT {group}, sum(label) / count(*) AS precision_at_k FROM (
    SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY score DESC, {ties}) AS rn
    FROM {source}) WHERE rn <= {k} GROUP BY ALL)"""


ORACLE_SQL: dict[str, str] = {}

ORACLE_SQL["subscription_state_merge"] = f"""WITH {STATE},
nc AS (SELECT sbsc_id, count(*) AS n_changes FROM (SELECT DISTINCT * FROM subscriptions) GROUP BY 1)
SELECT sbsc_id, user_id, prod_id, lower(trim(status)) AS status, start_dt, sbsc_end_dt, channel,
       updated_at, n_changes
FROM st JOIN nc USING (sbsc_id)"""

ORACLE_SQL["subscription_state_asof"] = f"""WITH {STATE.replace("FROM subscriptions", "FROM subscriptions WHERE updated_at <= TIMESTAMPTZ '2026-10-01 00:00:00+00'")}
SELECT sbsc_id, user_id, prod_id, lower(trim(status)) AS status, start_dt, sbsc_end_dt, updated_at
FROM st"""

ORACLE_SQL["live_subscription_spine"] = f"""WITH {STATE}, {DATES}
SELECT sbsc_id, feature_date, user_id, prod_id, start_dt, sbsc_end_dt
FROM st, fd
WHERE start_dt <= feature_date AND (sbsc_end_dt IS NULL OR sbsc_end_dt > feature_date)"""

ORACLE_SQL["churn_labels"] = f"""WITH {LABELS}
SELECT sbsc_id, feature_date, user_id, prod_id, label FROM lab"""

ORACLE_SQL["time_split"] = f"""WITH {LABELS},
sp AS (
  SELECT sbsc_id, feature_date, label,
    CASE WHEN feature_date + 7 < DATE '2026-10-28' THEN 'train'
         WHEN feature_date >= DATE '2026-10-28' AND feature_date + 7 < DATE '2026-11-25' THEN 'validation'
         WHEN feature_date >= DATE '2026-11-25' THEN 'test' END AS split
  FROM lab)
SELECT * FROM sp WHERE split IS NOT NULL"""

ORACLE_SQL["payment_features"] = f"""WITH {LABELS}, {PAYMENTS}, {PAY_FEATS}
SELECT * FROM pf"""

ORACLE_SQL["plan_change_features"] = f"""WITH {LABELS}, {PLAN}, {PLAN_FEATS}
SELECT * FROM plf"""

ORACLE_SQL["behavior_features"] = f"""WITH {LABELS}, {LOGS}, {BEH_FEATS}
SELECT * FROM bf"""

FEATURE_TABLE_BODY = f"""{LABELS}, {PAYMENTS}, {PLAN}, {LOGS}, {PAY_FEATS}, {PLAN_FEATS}, {BEH_FEATS},
ft AS (
  SELECT l.sbsc_id, l.feature_date, l.user_id, l.prod_id, l.label,
         pf.* EXCLUDE (sbsc_id, feature_date), plf.* EXCLUDE (sbsc_id, feature_date),
         bf.* EXCLUDE (sbsc_id, feature_date)
  FROM lab l JOIN pf USING (sbsc_id, feature_date) JOIN plf USING (sbsc_id, feature_date)
       JOIN bf USING (sbsc_id, feature_date))"""

ORACLE_SQL["feature_table"] = f"""WITH {FEATURE_TABLE_BODY}
SELECT * FROM ft"""

ORACLE_SQL["feature_store_write"] = f"""WITH {FEATURE_TABLE_BODY}
SELECT sbsc_id, feature_date, label, fail_cnt_14d, succ_cnt_30d, cancel_page_visit_14d,
       switch_cnt_30d FROM ft"""

DAILY_ACTIVITY = f"""{STATE}, {PAYMENTS}, {LOGS},
pd AS (SELECT user_id, prod_id, d, count(*) FILTER (WHERE status = 'success') AS succ,
              count(*) FILTER (WHERE status = 'fail') AS fail
       FROM pay WHERE status IN ('success', 'fail') GROUP BY ALL),
vd AS (SELECT uk, d, count(*) AS v FROM flg WHERE is_visit GROUP BY ALL),
act AS (
  SELECT sbsc_id, d, succ, fail, 0 AS v FROM st JOIN pd USING (user_id, prod_id)
  UNION ALL
  SELECT sbsc_id, vd.d, 0, 0, vd.v FROM st JOIN vd ON vd.uk = lower(st.user_id)),
da AS (
  SELECT sbsc_id, d AS day, CAST(sum(succ) AS BIGINT) AS succ_cnt,
         CAST(sum(fail) AS BIGINT) AS fail_cnt, CAST(sum(v) AS BIGINT) AS cancel_page_visit
  FROM act WHERE d BETWEEN DATE '2026-07-01' AND DATE '2026-12-31'
  GROUP BY ALL HAVING sum(succ) + sum(fail) + sum(v) > 0)"""

ORACLE_SQL["daily_activity"] = f"""WITH {DAILY_ACTIVITY}
SELECT * FROM da"""

ORACLE_SQL["build_sequences"] = f"""WITH {DAILY_ACTIVITY}, {DATES},
lab AS (
  SELECT sbsc_id, feature_date, start_dt,
         CASE WHEN sbsc_end_dt - feature_date BETWEEN 1 AND 7 THEN 1 ELSE 0 END AS label
  FROM st, fd
  WHERE start_dt <= feature_date AND (sbsc_end_dt IS NULL OR sbsc_end_dt > feature_date)
    AND feature_date + 7 <= DATE '2026-12-31'),
steps AS (SELECT l.*, i, l.feature_date + CAST(i - 13 AS INTEGER) AS day
          FROM lab l, range(14) r(i))
SELECT s.sbsc_id, s.feature_date, s.label,
       list([CASE WHEN s.day >= s.start_dt THEN coalesce(da.succ_cnt, 0) ELSE 0 END::DOUBLE,
             CASE WHEN s.day >= s.start_dt THEN coalesce(da.fail_cnt, 0) ELSE 0 END::DOUBLE,
             CASE WHEN s.day >= s.start_dt THEN coalesce(da.cancel_page_visit, 0) ELSE 0 END::DOUBLE]
            ORDER BY s.i) AS seq
FROM steps s LEFT JOIN da ON da.sbsc_id = s.sbsc_id AND da.day = s.day
GROUP BY 1, 2, 3"""

ORACLE_SQL["score_history_dedupe"] = """SELECT user_id, prod_id, feature_date, model_version, id, score,
       threshold, event_type, scored_at, n_runs
FROM (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY user_id, prod_id,
             feature_date, model_version) AS n_runs
      FROM scored_events
      WINDOW w AS (PARTITION BY user_id, prod_id, feature_date, model_version
                   ORDER BY scored_at DESC, id DESC))
WHERE rn = 1"""

RISK = "CASE WHEN score >= 0.70 THEN 'high' WHEN score >= 0.40 THEN 'medium' ELSE 'low' END"

ORACLE_SQL["risk_levels"] = f"""WITH {SCORES}
SELECT id, user_id, prod_id, feature_date, model_version, score, {RISK} AS risk_level FROM sc"""

ORACLE_SQL["risk_level_distribution"] = f"""WITH {SCORES},
g AS (SELECT feature_date, model_version, {RISK} AS risk_level, count(*) AS n,
             avg(CAST(score AS DOUBLE)) AS mean_score FROM sc GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY feature_date, model_version) AS share FROM g"""

CURRENT = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, prod_id
                                 ORDER BY feature_date DESC, scored_at DESC, id DESC) AS rn
    FROM scored_events WHERE score IS NOT NULL) WHERE rn = 1)"""

ORACLE_SQL["latest_user_metrics"] = f"""WITH {CURRENT}
SELECT user_id, prod_id, score, {RISK} AS risk_level, model_version, scored_at FROM cur"""

ORACLE_SQL["top_risk_per_product"] = f"""WITH {CURRENT}
SELECT prod_id, CAST(rk AS INT) AS rank, user_id, score, model_version FROM (
  SELECT *, row_number() OVER (PARTITION BY prod_id ORDER BY score DESC, user_id ASC) AS rk
  FROM cur) WHERE rk <= 10"""

ORACLE_SQL["explanation_factor_counts"] = """WITH f AS (
  SELECT id, model_version, date_trunc('month', feature_date) AS month, unnest(
    from_json(json_extract(explanation, '$.top_factors'),
              '[{"name": "VARCHAR", "contribution": "DOUBLE"}]')) AS e
  FROM scored_events WHERE score IS NOT NULL AND score >= 0.70 AND explanation IS NOT NULL
    AND json_valid(explanation))
SELECT model_version, CAST(month AS DATE) AS month, e.name AS name, count(DISTINCT id) AS n_events,
       sum(e.contribution) AS sum_contribution, sum(e.contribution) / count(*) AS mean_contribution
FROM f GROUP BY ALL"""

ORACLE_SQL["score_request_serving"] = """WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
m AS (
  SELECT r.request_id, e.id AS event_id, e.model_version, e.score, e.explanation,
         row_number() OVER (PARTITION BY r.request_id ORDER BY e.scored_at DESC, e.id DESC) AS rn
  FROM r JOIN scored_events e ON e.user_id = r.user_id AND e.prod_id = r.prod_id
       AND e.scored_at <= r.requested_at AND e.score IS NOT NULL)
SELECT r.request_id, r.user_id, r.prod_id, r.requested_at, m.event_id, m.model_version,
       CAST(m.score AS DOUBLE) AS score,
       CASE WHEN m.score IS NULL THEN NULL WHEN m.score >= 0.70 THEN 'high'
            WHEN m.score >= 0.40 THEN 'medium' ELSE 'low' END AS risk_level,
       CASE WHEN m.event_id IS NULL THEN NULL ELSE coalesce(from_json(
         json_extract(m.explanation, '$.top_factors'),
         '[{"name": "VARCHAR", "contribution": "DOUBLE"}]'), []) END AS top_factors
FROM r LEFT JOIN m ON m.request_id = r.request_id AND m.rn = 1"""

ORACLE_SQL["stream_score"] = f"""WITH s AS ({ORACLE_SQL["score_request_serving"]})
SELECT request_id, event_id, model_version, score, risk_level, top_factors FROM s"""

ORACLE_SQL["score_backtest_set"] = f"""WITH {BACKTEST}
SELECT * FROM bt"""

ORACLE_SQL["log_loss"] = f"""WITH {BACKTEST}
SELECT model_version, count(*) AS n,
       avg(-(label * ln(greatest(least(CAST(score AS DOUBLE), 1 - 1e-7), 1e-7))
             + (1 - label) * ln(1 - greatest(least(CAST(score AS DOUBLE), 1 - 1e-7), 1e-7))))
         AS log_loss
FROM bt GROUP BY 1"""

ORACLE_SQL["roc_auc"] = f"""WITH {BACKTEST}, {_curve("model_version")}
SELECT model_version, positives, negatives, roc_auc FROM curve"""

ORACLE_SQL["pr_auc"] = f"""WITH {BACKTEST}, {_curve("model_version")}
SELECT model_version, positives, pr_auc FROM curve"""

ORACLE_SQL["precision_at_k"] = f"""WITH {BACKTEST}, {_patk("model_version")}
SELECT model_version, 10 AS k, precision_at_k FROM pk"""

ORACLE_SQL["compute_metrics"] = f"""WITH {BACKTEST}, {_curve("model_version")}, {_patk("model_version")}
SELECT model_version, n, positives, positives / n AS positive_rate, roc_auc, pr_auc, precision_at_k
FROM curve JOIN pk USING (model_version)"""

ORACLE_SQL["model_kpi_gate"] = f"""WITH {BACKTEST}, {_curve("model_version")}, {_patk("model_version")},
m AS (SELECT model_version, positives / n AS positive_rate, roc_auc, pr_auc, precision_at_k
      FROM curve JOIN pk USING (model_version))
SELECT model_version, roc_auc, pr_auc, precision_at_k,
       coalesce(roc_auc >= 0.78, false) AS roc_ok,
       coalesce(pr_auc >= 1.3 * positive_rate, false) AS pr_ok,
       coalesce(precision_at_k >= 0.35, false) AS patk_ok,
       coalesce(roc_auc >= 0.78, false) AND coalesce(pr_auc >= 1.3 * positive_rate, false)
         AND coalesce(precision_at_k >= 0.35, false) AS passed
FROM m"""

_SEG = "model_version, category, month"
ORACLE_SQL["segment_metrics"] = f"""WITH {BACKTEST},
sg AS (SELECT bt.*, p.category, CAST(date_trunc('month', bt.feature_date) AS DATE) AS month
       FROM bt LEFT JOIN products p USING (prod_id)),
{_curve(_SEG, "sg")}, {_patk(_SEG, "sg")}
SELECT curve.model_version, curve.category, curve.month, n, positives, roc_auc, pr_auc,
       precision_at_k
FROM curve JOIN pk ON curve.model_version = pk.model_version
     AND curve.category IS NOT DISTINCT FROM pk.category AND curve.month = pk.month"""

ORACLE_SQL["roc_auc_binned"] = f"""WITH {BACKTEST},
h AS (SELECT model_version, least(floor(score * 1000), 999) AS b,
             sum(label) AS p, count(*) - sum(label) AS n FROM bt GROUP BY ALL),
r AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY model_version ORDER BY b
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM h)
SELECT model_version, CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (nb + n / 2.0)) / (sum(p) * sum(n)) END
         AS roc_auc
FROM r GROUP BY 1"""

ORACLE_SQL["threshold_sweep"] = f"""WITH {BACKTEST},
t AS (SELECT CAST(i * 0.05 AS DECIMAL(5,4)) AS threshold FROM range(1, 20) r(i)),
v AS (SELECT model_version, count(*) AS rows_, sum(label) AS pos FROM bt GROUP BY 1)
SELECT v.model_version, t.threshold,
       count(bt.id) AS sends, coalesce(sum(bt.label), 0) AS caught,
       CASE WHEN count(bt.id) > 0 THEN sum(bt.label) / count(bt.id) END AS precision,
       CASE WHEN max(v.pos) > 0 THEN coalesce(sum(bt.label), 0) / max(v.pos) END AS recall,
       count(bt.id) / max(v.rows_) AS send_share
FROM v CROSS JOIN t LEFT JOIN bt ON bt.model_version = v.model_version AND bt.score >= t.threshold
GROUP BY 1, 2"""

PROMO = f"""{SCORES.replace("WHERE score IS NOT NULL", "WHERE score IS NOT NULL AND event_type = 'daily_batch' AND feature_date BETWEEN DATE '2026-11-01' AND DATE '2026-12-31'")},
vis AS (
  SELECT DISTINCT ON (log_id) log_id, lower(user_id) AS uk,
         CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS d
  FROM web_logs WHERE user_id IS NOT NULL
    AND regexp_replace(regexp_extract(lower(page), '^[^?]*', 0), '(.)/+$', '\\1') = '/subscription/cancel'),
s2 AS (
  SELECT sc.*, {RISK} AS risk_level,
         (SELECT count(*) FROM vis WHERE vis.uk = lower(sc.user_id)
            AND sc.feature_date - vis.d BETWEEN 0 AND 13) AS cancel_visits
  FROM sc),
rec AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s2.id AS event_id, s2.user_id, s2.prod_id, s2.feature_date, s2.score, s2.risk_level,
           s2.cancel_visits, r.rule_id, r.action, r.coupon_id,
           row_number() OVER (PARTITION BY s2.id ORDER BY r.priority, r.rule_id) AS rn
    FROM s2 JOIN promotion_rules r ON r.active AND r.valid_from <= s2.feature_date
         AND (r.valid_to IS NULL OR r.valid_to >= s2.feature_date)
         AND (r.risk_level IS NULL OR r.risk_level = s2.risk_level)
         AND (r.min_score IS NULL OR r.min_score <= s2.score)
         AND (r.min_cancel_page_visits IS NULL OR r.min_cancel_page_visits <= s2.cancel_visits))
  WHERE rn = 1)"""

CAP = f"""{PROMO},
held AS (
  SELECT DISTINCT user_id, date_trunc('month', created_at AT TIME ZONE 'UTC') AS month
  FROM (SELECT DISTINCT ON (id) * FROM action_log)
  WHERE action_type = 'coupon' AND result = 'issued'),
cand AS (SELECT *, date_trunc('month', feature_date) AS month FROM rec WHERE action = 'coupon'),
free AS (SELECT c.*, row_number() OVER (PARTITION BY c.user_id, c.month
                      ORDER BY c.feature_date, c.score DESC, c.prod_id, c.event_id) AS rn
         FROM cand c WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.user_id = c.user_id
                                       AND h.month = c.month)),
cap AS (
  SELECT c.event_id, c.user_id, c.prod_id, c.feature_date, c.coupon_id,
         CASE WHEN f.rn = 1 THEN 'issued' ELSE 'suppressed' END AS result
  FROM cand c LEFT JOIN free f USING (event_id))"""

ARMS = """arms AS (
  SELECT user_id,
         CAST(('0x' || substr(md5('retention-2026h2:' || lower(user_id)), 1, 8))::UBIGINT % 100 AS INT)
           AS bucket
  FROM subscribers)"""

ORACLE_SQL["ab_assign"] = f"""WITH {ARMS}
SELECT user_id, bucket, CASE WHEN bucket < 50 THEN 'treatment' ELSE 'control' END AS arm FROM arms"""

COUPONS = """cp AS (
  SELECT *, json_extract_string(payload, '$.coupon_id') AS coupon_id
  FROM (SELECT DISTINCT ON (id) * FROM action_log)
  WHERE action_type = 'coupon' AND result = 'issued'),
cpay AS (SELECT DISTINCT ON (payment_id) * FROM payments
         WHERE lower(trim(status)) = 'success' AND coupon_amt > 0)"""

ORACLE_SQL["coupon_redemption"] = f"""WITH {COUPONS},
red AS (SELECT cp.id, EXISTS (SELECT 1 FROM cpay p WHERE p.user_id = cp.user_id
                AND p.prod_id = cp.prod_id AND p.paid_at >= cp.created_at
                AND p.paid_at <= cp.created_at + INTERVAL 30 DAY) AS hit
        FROM cp)
SELECT CAST(date_trunc('month', cp.created_at AT TIME ZONE 'UTC') AS DATE) AS month, cp.coupon_id,
       count(*) AS issued, count(*) FILTER (WHERE red.hit) AS redeemed,
       count(*) FILTER (WHERE red.hit) / count(*) AS rate
FROM cp JOIN red USING (id) GROUP BY 1, 2"""

ORACLE_SQL["send_volume_monthly"] = """SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       action_type, count(*) AS attempted,
       count(*) FILTER (WHERE result IN ('issued', 'sent')) AS sends,
       count(DISTINCT user_id) FILTER (WHERE result IN ('issued', 'sent')) AS users
FROM (SELECT DISTINCT ON (id) * FROM action_log) GROUP BY 1, 2"""

ORACLE_SQL["churn_rate_monthly"] = f"""WITH {STATE},
m AS (SELECT CAST(x AS DATE) AS month FROM generate_series(DATE '2026-07-01', DATE '2026-12-01',
                                                          INTERVAL 1 MONTH) t(x)),
l AS (SELECT m.month, st.prod_id, st.sbsc_end_dt FROM st, m
      WHERE st.start_dt <= m.month AND (st.sbsc_end_dt IS NULL OR st.sbsc_end_dt > m.month))
SELECT month, prod_id, count(*) AS live_at_start,
       count(*) FILTER (WHERE sbsc_end_dt <= last_day(month)) AS churned,
       count(*) FILTER (WHERE sbsc_end_dt <= last_day(month)) / count(*) AS churn_rate
FROM l GROUP BY 1, 2"""

ORACLE_SQL["campaign_kpis"] = f"""WITH {STATE}, {ARMS}, {COUPONS},
a AS (SELECT user_id, CASE WHEN bucket < 50 THEN 'treatment' ELSE 'control' END AS arm FROM arms),
ch AS (SELECT DISTINCT user_id FROM st
       WHERE sbsc_end_dt BETWEEN DATE '2026-07-01' AND DATE '2026-12-31'),
sn AS (SELECT user_id, count(*) AS sends FROM (SELECT DISTINCT ON (id) * FROM action_log)
       WHERE result IN ('issued', 'sent') GROUP BY 1),
hr AS (SELECT DISTINCT user_id FROM scored_events WHERE score IS NOT NULL AND score >= 0.70),
cu AS (SELECT DISTINCT user_id FROM cp),
cv AS (SELECT DISTINCT cp.user_id FROM cp JOIN cpay p ON p.user_id = cp.user_id
       AND p.paid_at >= cp.created_at AND p.paid_at <= cp.created_at + INTERVAL 30 DAY)
SELECT a.arm, count(*) AS users, count(ch.user_id) AS churned, count(ch.user_id) / count(*) AS churn_rate,
       CAST(coalesce(sum(sn.sends), 0) AS BIGINT) AS sends, count(hr.user_id) AS high_risk,
       count(*) FILTER (WHERE hr.user_id IS NOT NULL AND cu.user_id IS NOT NULL) AS coupon_users,
       count(*) FILTER (WHERE hr.user_id IS NOT NULL AND cu.user_id IS NOT NULL
                        AND cv.user_id IS NOT NULL) AS converted,
       CASE WHEN count(*) FILTER (WHERE hr.user_id IS NOT NULL AND cu.user_id IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE hr.user_id IS NOT NULL AND cu.user_id IS NOT NULL
                                  AND cv.user_id IS NOT NULL)
                 / count(*) FILTER (WHERE hr.user_id IS NOT NULL AND cu.user_id IS NOT NULL) END
         AS conversion
FROM a LEFT JOIN ch USING (user_id) LEFT JOIN sn USING (user_id) LEFT JOIN hr USING (user_id)
     LEFT JOIN cu USING (user_id) LEFT JOIN cv USING (user_id)
GROUP BY 1"""

ORACLE_SQL["late_arrival_corrections"] = f"""WITH {LOGS}, {DATES},
w AS (
  SELECT g.uk AS user_id, fd.feature_date,
    count(*) FILTER (WHERE is_visit AND rd <= fd.feature_date) AS cancel_page_visit_on_time,
    count(*) FILTER (WHERE is_visit) AS cancel_page_visit_final,
    count(*) FILTER (WHERE is_faq AND rd <= fd.feature_date) AS faq_cancel_views_on_time,
    count(*) FILTER (WHERE is_faq) AS faq_cancel_views_final,
    count(*) FILTER (WHERE is_search AND rd <= fd.feature_date) AS cancel_keyword_search_on_time,
    count(*) FILTER (WHERE is_search) AS cancel_keyword_search_final
  FROM flg g JOIN fd ON fd.feature_date - g.d BETWEEN 0 AND 13
  WHERE is_visit OR is_faq OR is_search GROUP BY 1, 2)
SELECT * FROM w
WHERE cancel_page_visit_on_time <> cancel_page_visit_final
   OR faq_cancel_views_on_time <> faq_cancel_views_final
   OR cancel_keyword_search_on_time <> cancel_keyword_search_final"""

ORACLE_SQL["stream_behavior_features"] = f"""WITH {LOGS},
dc AS (SELECT uk AS user_id, d AS day, count(*) FILTER (WHERE is_visit) AS cancel_page_visit,
              count(*) FILTER (WHERE is_faq) AS faq_cancel_views,
              count(*) FILTER (WHERE is_search) AS cancel_keyword_search
       FROM flg WHERE is_visit OR is_faq OR is_search GROUP BY 1, 2)
SELECT a.user_id, a.day, a.cancel_page_visit, a.faq_cancel_views, a.cancel_keyword_search,
       sum(b.cancel_page_visit) AS cancel_page_visit_14d,
       sum(b.faq_cancel_views) AS faq_cancel_views_14d,
       sum(b.cancel_keyword_search) AS cancel_keyword_search_14d
FROM dc a JOIN dc b ON b.user_id = a.user_id AND a.day - b.day BETWEEN 0 AND 13
GROUP BY 1, 2, 3, 4, 5"""

METRIC_CHECKS = r"""mu AS (
  SELECT *, trim(user_id) AS u, trim(prod_id) AS p, trim(score) AS s, lower(trim(risk_level)) AS r,
         trim(scored_at) AS t FROM metric_uploads),
chk AS (
  SELECT *,
    CASE WHEN regexp_matches(s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(s AS DECIMAL(38,10)) END AS sv,
    CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?Z?$')
         THEN TRY_CAST(replace(regexp_replace(t, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS tv
  FROM mu),
rs AS (
  SELECT *, CASE WHEN u IS NULL OR u = '' THEN 'user_id'
                 WHEN p IS NULL OR p = '' THEN 'prod_id'
                 WHEN sv IS NULL OR sv < 0 OR sv > 1 THEN 'score'
                 WHEN r IS NULL OR r NOT IN ('high', 'medium', 'low') THEN 'risk_level'
                 WHEN tv IS NULL THEN 'scored_at' END AS reason
  FROM chk)"""

ORACLE_SQL["metric_upload_rejects"] = f"""WITH {METRIC_CHECKS}
SELECT src_file, line_no, reason FROM rs WHERE reason IS NOT NULL"""

ORACLE_SQL["metrics_csv_load"] = f"""WITH {METRIC_CHECKS}
SELECT lower(u) AS user_id, p AS prod_id, CAST(round(sv, 4) AS DECIMAL(5,4)) AS score, r AS risk_level,
       trim(model_version) AS model_version, tv AS scored_at
FROM (SELECT *, row_number() OVER (PARTITION BY lower(u), p ORDER BY tv DESC, src_file DESC,
                                   line_no DESC) AS rn FROM rs WHERE reason IS NULL)
WHERE rn = 1"""

ORACLE_SQL["payments_ingest"] = """SELECT DISTINCT ON (payment_id) payment_id, user_id, prod_id, paid_at,
       CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS pay_date, lower(trim(status)) AS status,
       amount, coupon_amt, pay_method, fail_code
FROM payments WHERE lower(trim(status)) IN ('success', 'fail', 'refund')"""

ORACLE_SQL["plan_changes_ingest"] = """SELECT DISTINCT ON (change_id) change_id, user_id, prod_id, changed_at,
       CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS change_date, from_tier, to_tier,
       coalesce(from_tier IS NOT NULL AND from_tier <> to_tier, false) AS is_switch,
       coalesce(from_tier IS NOT NULL AND from_tier <> to_tier AND to_tier < from_tier, false)
         AS is_downgrade
FROM plan_changes"""

WEB_INGEST = r"""wl AS (
  SELECT DISTINCT ON (log_id) log_id, lower(user_id) AS user_id, session_id, event_ts, received_at,
         CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
         regexp_replace(regexp_extract(lower(page), '^[^?]*', 0), '(.)/+$', '\1') AS page_path,
         nullif(lower(trim(regexp_replace(nfc_normalize(search_query), '\s+', ' ', 'g'))), '')
           AS query_norm,
         prod_id, device
  FROM web_logs)"""

ORACLE_SQL["web_logs_ingest"] = f"""WITH {WEB_INGEST}
SELECT * FROM wl"""

ORACLE_SQL["web_logs_stream_ingest"] = f"""WITH {WEB_INGEST}
SELECT log_id, user_id, event_ts, event_date, page_path, query_norm, prod_id FROM wl"""

ORACLE_SQL["stream_subscription_state"] = f"""WITH {STATE}
SELECT sbsc_id, user_id, prod_id, lower(trim(status)) AS status, start_dt, sbsc_end_dt, updated_at
FROM st"""

COMPOSE = f"""{PROMO},
tt AS (SELECT kind, lang, title FROM (
         SELECT *, row_number() OVER (PARTITION BY kind, lang ORDER BY updated_at DESC, passage_id)
           AS rn FROM kb_passages) WHERE rn = 1),
cm AS (
  SELECT rec.event_id, rec.user_id, rec.rule_id, rec.action,
    replace(replace(replace(r.message_template, '{{coupon_id}}', coalesce(r.coupon_id, '')),
                    '{{passage}}', coalesce(tt.title, '')),
            '{{name}}', coalesce(trim(nfc_normalize(s.full_name)), 'customer')) AS message
  FROM rec JOIN promotion_rules r USING (rule_id)
  LEFT JOIN subscribers s USING (user_id)
  LEFT JOIN tt ON tt.kind = CASE WHEN rec.action = 'coupon' THEN 'coupon' ELSE 'faq' END
       AND tt.lang = CASE WHEN regexp_matches(r.message_template,
                                              '[\\x{{1100}}-\\x{{11FF}}\\x{{3130}}-\\x{{318F}}\\x{{AC00}}-\\x{{D7A3}}]')
                          THEN 'ko' ELSE 'en' END
  WHERE r.message_template IS NOT NULL)"""

ORACLE_SQL["score_drift"] = f"""WITH {SCORES},
b AS (SELECT model_version, feature_date, score,
             greatest(least(CAST(floor(CAST(score AS DOUBLE) * 10) AS INT), 9), 0) AS bin FROM sc),
refm AS (SELECT model_version, min(date_trunc('month', feature_date)) AS reference_month
         FROM b GROUP BY ALL),
bins AS (SELECT CAST(x AS INT) AS bin FROM range(10) t(x)),
wk AS (SELECT DISTINCT model_version, CAST(date_trunc('week', feature_date) AS DATE) AS week_start
       FROM b),
wc AS (SELECT wk.model_version, week_start, bins.bin, count(b.score) AS n
       FROM wk CROSS JOIN bins
       LEFT JOIN b ON b.model_version = wk.model_version AND b.bin = bins.bin
                  AND CAST(date_trunc('week', b.feature_date) AS DATE) = wk.week_start
       GROUP BY ALL),
rc AS (SELECT r.model_version, bins.bin, count(b.score) AS n
       FROM refm r CROSS JOIN bins
       LEFT JOIN b ON b.model_version = r.model_version AND b.bin = bins.bin
                  AND date_trunc('month', b.feature_date) = r.reference_month
       GROUP BY ALL),
ws AS (SELECT *, (n + 0.5) / (sum(n) OVER (PARTITION BY model_version, week_start) + 5.0) AS a
       FROM wc),
rs AS (SELECT *, (n + 0.5) / (sum(n) OVER (PARTITION BY model_version) + 5.0) AS e FROM rc),
psi AS (SELECT ws.model_version, week_start, sum((a - e) * ln(a / e)) AS psi
        FROM ws JOIN rs USING (model_version, bin) GROUP BY ALL),
wm AS (SELECT model_version, CAST(date_trunc('week', feature_date) AS DATE) AS week_start,
              count(*) AS n, CAST(sum(score) AS DOUBLE) / count(*) AS mean_score FROM b GROUP BY ALL),
rm AS (SELECT b.model_version, CAST(sum(score) AS DOUBLE) / count(*) AS reference_mean_score
       FROM b JOIN refm r ON b.model_version = r.model_version
                          AND date_trunc('month', b.feature_date) = r.reference_month
       GROUP BY ALL)
SELECT wm.model_version, wm.week_start, CAST(refm.reference_month AS DATE) AS reference_month,
       wm.n, wm.mean_score, rm.reference_mean_score, psi.psi, psi.psi >= 0.2 AS drifted
FROM wm JOIN psi USING (model_version, week_start) JOIN refm USING (model_version)
JOIN rm USING (model_version)"""

ORACLE_SQL["coupon_uplift_by_segment"] = f"""WITH {STATE},
top AS (SELECT user_id, prod_id, max(score) AS max_score FROM scored_events
        WHERE score IS NOT NULL AND feature_date BETWEEN DATE '2026-07-01' AND DATE '2026-12-31'
        GROUP BY ALL),
u AS (
  SELECT p.category,
         CASE WHEN max_score >= 0.70 THEN 'high' WHEN max_score >= 0.40 THEN 'medium' ELSE 'low' END
           AS risk_level,
         CASE WHEN CAST(('0x' || substr(md5('retention-2026h2:' || lower(st.user_id)), 1, 8))::UBIGINT
                        % 100 AS INT) < 50 THEN 'treatment' ELSE 'control' END AS arm,
         coalesce(st.sbsc_end_dt BETWEEN DATE '2026-07-01' AND DATE '2026-12-31', false) AS churned
  FROM st JOIN top USING (user_id, prod_id) JOIN products p USING (prod_id)
  WHERE st.start_dt <= DATE '2026-12-31'
    AND (st.sbsc_end_dt IS NULL OR st.sbsc_end_dt >= DATE '2026-07-01')),
g AS (SELECT category, risk_level,
             count(*) FILTER (WHERE arm = 'treatment') AS treatment_subs,
             count(*) FILTER (WHERE arm = 'treatment' AND churned) AS treatment_churned,
             count(*) FILTER (WHERE arm = 'control') AS control_subs,
             count(*) FILTER (WHERE arm = 'control' AND churned) AS control_churned
      FROM u GROUP BY ALL)
SELECT *, CASE WHEN treatment_subs > 0 THEN treatment_churned / treatment_subs END
            AS treatment_churn_rate,
          CASE WHEN control_subs > 0 THEN control_churned / control_subs END AS control_churn_rate,
          CASE WHEN control_subs > 0 THEN control_churned / control_subs END
          - CASE WHEN treatment_subs > 0 THEN treatment_churned / treatment_subs END AS uplift
FROM g"""

ORACLE_SQL["payment_recovery"] = """WITH p AS (
  SELECT DISTINCT ON (payment_id) payment_id, user_id, prod_id, paid_at, fail_code,
         lower(trim(status)) AS status
  FROM payments),
f AS (SELECT * FROM p WHERE status = 'fail'),
s AS (SELECT * FROM p WHERE status = 'success'),
r AS (SELECT DISTINCT f.payment_id FROM f JOIN s
        ON s.user_id = f.user_id AND s.prod_id = f.prod_id
       AND s.paid_at >= f.paid_at AND s.paid_at <= f.paid_at + INTERVAL 7 DAY)
SELECT f.prod_id, f.fail_code, count(*) AS failed, count(r.payment_id) AS recovered,
       count(r.payment_id) / count(*) AS recovery_rate
FROM f LEFT JOIN r USING (payment_id) GROUP BY ALL"""
