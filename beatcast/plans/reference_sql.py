"""Reference SQL (DuckDB dialect) for the core stages, used to check the Spark jobs.

Each constant computes one stage directly from the landed tables, registered as views
under their table names. The formulations deliberately differ from the Spark plans:
NaN is recognized through its text form
(DuckDB can fold ``isnan`` on Parquet columns from file statistics). The as-of step uses
DuckDB's ``ASOF JOIN`` and the EMA test sums the weighted
differences over an explicit 400-bar self-join (9/11 to the 400th power is below
1e-34), so agreement is evidence that both are right.
"""

# Bars: one adjusted bar per normalized ticker and trading day, latest download wins.
# Prices round half-up on their shortest decimal text, as Spark's double-to-decimal cast does.
BARS_SQL = r"""
WITH keyed AS (
    SELECT *,
           upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS bar_ticker,
           CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS bar_date
    FROM price_rows
), latest AS (
    SELECT *,
           row_number() OVER (PARTITION BY bar_ticker, bar_date
                              ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM keyed
    WHERE bar_date BETWEEN DATE '2000-01-01' AND DATE '2014-12-31'
), clean AS (
    SELECT bar_ticker, bar_date, volume,
           CASE WHEN CAST(open AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE open END AS o,
           CASE WHEN CAST(high AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE high END AS h,
           CASE WHEN CAST(low AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE low END AS l,
           CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS c,
           CASE WHEN CAST(adj_close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE adj_close END AS a
    FROM latest WHERE rn = 1
)
SELECT bar_ticker AS ticker, bar_date AS date,
       CAST(CAST(CASE WHEN c = a THEN o WHEN c <> 0 THEN o * (a / c) END AS VARCHAR) AS DECIMAL(18,2)) AS open,
       CAST(CAST(CASE WHEN c = a THEN h WHEN c <> 0 THEN h * (a / c) END AS VARCHAR) AS DECIMAL(18,2)) AS high,
       CAST(CAST(CASE WHEN c = a THEN l WHEN c <> 0 THEN l * (a / c) END AS VARCHAR) AS DECIMAL(18,2)) AS low,
       CAST(CAST(CASE WHEN c = a THEN c WHEN c <> 0 THEN c * (a / c) END AS VARCHAR) AS DECIMAL(18,2)) AS close,
       CAST(volume AS BIGINT) AS volume
FROM clean
"""

# Releases: one typed release per ticker and fiscal quarter from the latest download.
RELEASES_SQL = r"""
WITH files AS (
    SELECT upper(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.[^.]*$', '')) AS ticker,
           file_path, fetched_at,
           from_json(payload, '[{"release_date":"VARCHAR","eps":"DOUBLE",
                                 "wallstreet_eps_estimate":"DOUBLE",
                                 "consensus_eps_estimate":"DOUBLE",
                                 "fiscal_year":"INTEGER","fiscal_quarter":"INTEGER"}]') AS arr
    FROM release_files
    WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'ARRAY'
), elements AS (
    SELECT ticker, file_path, fetched_at, unnest(arr) AS r, unnest(range(len(arr))) AS pos
    FROM files
), typed AS (
    SELECT ticker,
           CAST(try_strptime(split_part(r.release_date, 'T', 1), '%Y-%m-%d') AS DATE) AS date,
           r.eps AS eps,
           r.wallstreet_eps_estimate AS wallstreet_estimates,
           r.consensus_eps_estimate AS estimize_estimates,
           r.fiscal_year AS fiscal_year,
           r.fiscal_quarter AS fiscal_quarter,
           row_number() OVER (PARTITION BY ticker, r.fiscal_year, r.fiscal_quarter
                              ORDER BY fetched_at DESC, file_path DESC, pos) AS rn
    FROM elements
    WHERE r IS NOT NULL AND r.release_date IS NOT NULL
      AND r.fiscal_year IS NOT NULL AND r.fiscal_quarter IS NOT NULL
)
SELECT ticker, date, eps, wallstreet_estimates, estimize_estimates, fiscal_year, fiscal_quarter
FROM typed WHERE rn = 1
"""

# Labelled releases: zero fill, fiscal-year exclusion, strict beat label.
LABELLED_RELEASES_SQL = f"""
WITH releases AS ({RELEASES_SQL}), filled AS (
    SELECT ticker, date,
           coalesce(eps, 0.0) AS eps,
           coalesce(wallstreet_estimates, 0.0) AS wallstreet_estimates,
           coalesce(estimize_estimates, 0.0) AS estimize_estimates,
           fiscal_year, fiscal_quarter
    FROM releases
)
SELECT *, CAST(CASE WHEN eps > wallstreet_estimates THEN 1 ELSE 0 END AS INTEGER) AS beat
FROM filled
WHERE fiscal_year NOT IN (1999, 2015, 2016, 2017, 2018)
"""

# Labelled bars: every usable bar with its ticker's next release (on or after the bar).
_LABELLED_BARS_TEMPLATE = f"""
WITH bars AS ({BARS_SQL}), labelled AS ({LABELLED_RELEASES_SQL}),
first_per_date AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date
                                     ORDER BY fiscal_year, fiscal_quarter) AS rn
        FROM labelled WHERE date IS NOT NULL
    ) WHERE rn = 1
), usable AS (
    SELECT * FROM bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL
)
SELECT b.ticker, b.date, b.open, b.high, b.low, b.close, b.volume,
       r.fiscal_year, r.fiscal_quarter, r.beat
FROM usable b ASOF JOIN first_per_date r ON b.ticker = r.ticker AND b.date {{op}} r.date
"""
LABELLED_BARS_SQL = _LABELLED_BARS_TEMPLATE.replace("{op}", "<=")
# Strict variant: a bar dated on a release day goes to the next release.
LABELLED_BARS_STRICT_SQL = _LABELLED_BARS_TEMPLATE.replace("{op}", "<")

def _series(labelled_bars_sql: str) -> str:
    return f"""
labelled_bars AS ({labelled_bars_sql}),
series AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
    FROM labelled_bars
),
ema_parts AS (
    SELECT t.ticker, t.date,
           sum(pow(9.0 / 11.0, t.n - j.n) * CAST(j.close AS DOUBLE)) AS num,
           sum(pow(9.0 / 11.0, t.n - j.n)) AS den,
           sum(pow(9.0 / 11.0, t.n - j.n) * CAST(t.close - j.close AS DOUBLE)) AS diff
    FROM series t JOIN series j
      ON j.ticker = t.ticker AND j.n BETWEEN t.n - 400 AND t.n
    GROUP BY t.ticker, t.date
),
signals AS (
    SELECT s.*, e.num / e.den AS ema, e.diff AS ema_diff,
           sum(s.close) OVER w20 AS sum20,
           avg(CAST(s.close AS DOUBLE)) OVER w20 AS avg20,
           s.close - lag(s.close) OVER w AS mom,
           s.volume - lag(s.volume) OVER w AS vmom
    FROM series s JOIN ema_parts e USING (ticker, date)
    WINDOW w AS (PARTITION BY s.ticker ORDER BY s.date),
           w20 AS (PARTITION BY s.ticker ORDER BY s.date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
"""


_SERIES = _series(LABELLED_BARS_SQL)

# Daily indicators per labelled bar.
DAILY_INDICATORS_SQL = f"""
WITH {_SERIES}
SELECT ticker, date,
       CASE WHEN n >= 20 THEN avg20 END AS sma_20,
       CASE WHEN n >= 9 THEN ema END AS ema_10,
       mom AS momentum_1,
       CAST(vmom AS BIGINT) AS v_momentum_1
FROM signals
"""

def _features(series: str, extra_signal: str = "", extra_name: str = "") -> str:
    extra_flag = f", CASE WHEN {extra_signal} THEN 1 ELSE 0 END AS extra" if extra_signal else ""
    extra_col = (
        f"CAST(CASE WHEN 2 * sum(extra) > count(extra) THEN 1 ELSE 0 END AS INTEGER) AS {extra_name},"
        if extra_signal else ""
    )
    return f"""
WITH {series},
flags AS (
    SELECT ticker, fiscal_year, fiscal_quarter, beat,
           CASE WHEN close > open THEN 1 ELSE 0 END AS up,
           CASE WHEN n >= 20 AND close * 20 > sum20 THEN 1 ELSE 0 END AS sma,
           CASE WHEN n >= 9 AND ema_diff > 0 THEN 1 ELSE 0 END AS ema,
           CASE WHEN mom IS NULL THEN NULL WHEN mom > 0 THEN 1 ELSE 0 END AS pm,
           CASE WHEN vmom IS NULL THEN NULL WHEN vmom > 0 THEN 1 ELSE 0 END AS vm
           {extra_flag}
    FROM signals
)
SELECT ticker,
       fiscal_year AS yr,
       fiscal_quarter AS qtr,
       CAST(CASE WHEN 2 * sum(up) > count(up) THEN 1 ELSE 0 END AS INTEGER) AS up_day,
       CAST(CASE WHEN 2 * sum(sma) > count(sma) THEN 1 ELSE 0 END AS INTEGER) AS p_over_20,
       CAST(CASE WHEN 2 * sum(ema) > count(ema) THEN 1 ELSE 0 END AS INTEGER) AS p_over_10_ema,
       CAST(CASE WHEN 2 * sum(pm) > count(pm) THEN 1 ELSE 0 END AS INTEGER) AS p_mom_1,
       CAST(CASE WHEN 2 * sum(vm) > count(vm) THEN 1 ELSE 0 END AS INTEGER) AS v_mom_1,
       {extra_col}
       CAST(max(beat) AS INTEGER) AS target
FROM flags
GROUP BY ticker, fiscal_year, fiscal_quarter
"""


# Quarterly features: five majority flags and the target per ticker and fiscal quarter.
FEATURES_SQL = _features(_SERIES)
# The same with the strict as-of step.
FEATURES_STRICT_SQL = _features(_series(LABELLED_BARS_STRICT_SQL))
# Built-in features plus a majority flag of bars closing in the upper half of their range.
FEATURES_WITH_UPPER_HALF_SQL = _features(_SERIES, "close - low > high - close", "close_upper_half")


# Legacy labelled releases from whole-file CSV text, both layouts.
LEGACY_RELEASES_SQL = r"""
WITH files AS (
    SELECT upper(regexp_replace(regexp_extract(file_name, '[^/]*$'), '_estimize\.csv$', '')) AS ticker,
           list_filter(regexp_split_to_array(content, '\r\n|\r|\n'),
                       lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') <> '') AS lines
    FROM legacy_release_files
    WHERE suffix(file_name, '_estimize.csv')
), data_lines AS (
    SELECT ticker, lines[1] AS header, unnest(lines[2:]) AS line FROM files
), fields AS (
    SELECT ticker, header, string_split(line, ',') AS f FROM data_lines
), typed AS (
    SELECT ticker, header, f,
           regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS d1,
           list_transform(f, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS t
    FROM fields WHERE len(f) = 9
), short_dates AS (
    SELECT *,
           CAST(try_strptime('20' || split_part(d1, '/', 3) || '-' || split_part(d1, '/', 1)
                             || '-' || split_part(d1, '/', 2), '%Y-%m-%d') AS DATE) AS short_date,
           CAST(try_strptime(d1, '%Y-%m-%d') AS DATE) AS iso_date
    FROM typed
)
SELECT ticker,
       CASE WHEN header LIKE 'date,date,%' THEN short_date ELSE coalesce(iso_date, short_date) END AS date,
       CASE WHEN t[4] = 'None' THEN NULL ELSE TRY_CAST(t[4] AS DOUBLE) END AS eps,
       CASE WHEN t[5] = 'None' THEN NULL ELSE TRY_CAST(t[5] AS DOUBLE) END AS wallstreet_estimates,
       CASE WHEN t[6] = 'None' THEN NULL ELSE TRY_CAST(t[6] AS DOUBLE) END AS estimize_estimates,
       CASE WHEN t[7] = 'None' THEN NULL ELSE TRY_CAST(t[7] AS INTEGER) END AS fiscal_year,
       CASE WHEN t[8] = 'None' THEN NULL ELSE TRY_CAST(t[8] AS INTEGER) END AS fiscal_quarter,
       CASE WHEN t[9] = 'None' THEN NULL ELSE TRY_CAST(t[9] AS INTEGER) END AS beat
FROM short_dates
"""

# Distinct normalized watch-list symbols with their screens.
UNIVERSE_SQL = r"""
SELECT symbol, list_sort(list_distinct(list(screen))) AS screens, count(*) AS lines,
       min(added_at) AS first_added_at
FROM (SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, screen, added_at FROM watchlist)
WHERE symbol <> ''
GROUP BY symbol
"""

# Typed training examples: exactly eight integer fields after trimming.
EXAMPLES_SQL = r"""
WITH t AS (
    SELECT file_name, line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f
    FROM training_lines
)
SELECT file_name, line_no,
       CAST(f[1] AS INTEGER) AS yr, CAST(f[2] AS INTEGER) AS qtr,
       CAST(f[3] AS INTEGER) AS up_day, CAST(f[4] AS INTEGER) AS p_over_20,
       CAST(f[5] AS INTEGER) AS p_over_10_ema, CAST(f[6] AS INTEGER) AS p_mom_1,
       CAST(f[7] AS INTEGER) AS v_mom_1, CAST(f[8] AS INTEGER) AS target
FROM t
WHERE len(f) = 8 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+')))
"""

_STAND_IN = f"""
examples AS ({EXAMPLES_SQL}),
cells AS (
    SELECT count(*) FILTER (WHERE target = 1 AND p_mom_1 = 1) AS tp,
           count(*) FILTER (WHERE target = 0 AND p_mom_1 = 0) AS tn,
           count(*) FILTER (WHERE target = 0 AND p_mom_1 = 1) AS fp,
           count(*) FILTER (WHERE target = 1 AND p_mom_1 = 0) AS fn
    FROM examples
)
"""


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0), 0.0)"


# Accuracy of the stand-in prediction (p_mom_1 as the prediction of target).
ACCURACY_SQL = f"""
WITH {_STAND_IN}
SELECT CAST(tp + tn + fp + fn AS BIGINT) AS examples, CAST(tp + tn AS BIGINT) AS correct,
       {_ratio("tp + tn", "tp + tn + fp + fn")} AS accuracy
FROM cells
"""

# Confusion counts of the stand-in prediction, always four cells.
CONFUSION_SQL = f"""
WITH {_STAND_IN}
SELECT 0 AS label, 0 AS prediction, CAST(tn AS BIGINT) AS examples FROM cells
UNION ALL SELECT 0, 1, CAST(fp AS BIGINT) FROM cells
UNION ALL SELECT 1, 0, CAST(fn AS BIGINT) FROM cells
UNION ALL SELECT 1, 1, CAST(tp AS BIGINT) FROM cells
"""

# Per-class report of the stand-in prediction.
CLASSIFICATION_REPORT_SQL = f"""
WITH {_STAND_IN},
classes AS (
    SELECT 'not-beat:0' AS class_name, {_ratio("tn", "tn + fn")} AS precision,
           {_ratio("tn", "tn + fp")} AS recall, tn + fp AS support FROM cells
    UNION ALL
    SELECT 'beat:1', {_ratio("tp", "tp + fp")}, {_ratio("tp", "tp + fn")}, tp + fn FROM cells
), with_f1 AS (
    SELECT *, {_ratio("2 * precision * recall", "precision + recall")} AS f1 FROM classes
)
SELECT class_name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM with_f1
UNION ALL
SELECT 'weighted',
       {_ratio("sum(precision * support)", "sum(support)")},
       {_ratio("sum(recall * support)", "sum(support)")},
       {_ratio("sum(f1 * support)", "sum(support)")},
       CAST(sum(support) AS BIGINT)
FROM with_f1
"""

# ROC area of hard predictions: (TPR + TNR) / 2.
ROC_AREA_SQL = f"""
WITH {_STAND_IN}
SELECT ({_ratio("tp", "tp + fn")} + {_ratio("tn", "tn + fp")}) / 2 AS roc_area FROM cells
"""

# Precision-recall area of hard predictions.
PR_AREA_SQL = f"""
WITH {_STAND_IN},
rates AS (
    SELECT {_ratio("tp", "tp + fn")} AS r, {_ratio("tp", "tp + fp")} AS p,
           {_ratio("tp + fn", "tp + tn + fp + fn")} AS s
    FROM cells
)
SELECT r * p + (1 - r) * (p + s) / 2 AS pr_area FROM rates
"""


def _flag_power_row(flag: str) -> str:
    return f"""
    SELECT '{flag}' AS flag,
           {_ratio(f"count(*) FILTER (WHERE {flag} = target)", "count(*)")} AS accuracy,
           ({_ratio(f"count(*) FILTER (WHERE {flag} = 1 AND target = 1)", "count(*) FILTER (WHERE target = 1)")}
            + {_ratio(f"count(*) FILTER (WHERE {flag} = 0 AND target = 0)", "count(*) FILTER (WHERE target = 0)")}) / 2
           AS roc_area,
           {_ratio(f"count(*) FILTER (WHERE {flag} = 1 AND target = 1)", f"count(*) FILTER (WHERE {flag} = 1)")}
           AS beat_rate_when_set
    FROM examples"""


# Each flag alone as the prediction of the beat.
FLAG_POWER_SQL = f"""
WITH examples AS ({EXAMPLES_SQL})
{" UNION ALL ".join(_flag_power_row(f) for f in ("up_day", "p_over_20", "p_over_10_ema", "p_mom_1", "v_mom_1"))}
"""

# Accuracy of always predicting a beat, per year and overall (yr null).
MAJORITY_BASELINE_SQL = f"""
WITH examples AS ({EXAMPLES_SQL})
SELECT yr, count(*) AS examples, count(*) FILTER (WHERE target = 1) AS beats,
       {_ratio("count(*) FILTER (WHERE target = 1)", "count(*)")} AS baseline_accuracy
FROM examples GROUP BY ROLLUP (yr)
"""

# Beats and misses per distinct input vector.
LABEL_CEILING_SQL = f"""
WITH examples AS ({EXAMPLES_SQL})
SELECT qtr, up_day, p_over_20, p_over_10_ema, p_mom_1, v_mom_1,
       count(*) AS examples,
       count(*) FILTER (WHERE target = 1) AS beats,
       count(*) FILTER (WHERE target = 0) AS misses,
       greatest(count(*) FILTER (WHERE target = 1), count(*) FILTER (WHERE target = 0)) AS best_correct
FROM examples GROUP BY ALL
"""

# Lines, examples, set-aside and distinct example lines per archive file.
TRAINING_LINE_COUNTS_SQL = r"""
WITH t AS (
    SELECT file_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS txt FROM training_lines
), k AS (
    SELECT file_name, txt,
           len(string_split(txt, ',')) = 8
           AND list_bool_and(list_transform(string_split(txt, ','), lambda x: regexp_full_match(x, '[+-]?[0-9]+')))
           AS is_example
    FROM t
)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE is_example) AS examples,
       count(*) - count(*) FILTER (WHERE is_example) AS set_aside,
       count(DISTINCT CASE WHEN is_example THEN txt END) AS distinct_examples
FROM k GROUP BY file_name
"""

# Beats, ties and misses per ticker over labelled releases.
BEAT_RATE_BY_TICKER_SQL = f"""
WITH labelled AS ({LABELLED_RELEASES_SQL})
SELECT ticker, count(*) AS releases,
       count(*) FILTER (WHERE eps > wallstreet_estimates) AS beats,
       count(*) FILTER (WHERE eps = wallstreet_estimates) AS ties,
       count(*) FILTER (WHERE eps < wallstreet_estimates) AS misses,
       count(*) FILTER (WHERE wallstreet_estimates = 0) AS zero_estimates,
       {_ratio("count(*) FILTER (WHERE eps > wallstreet_estimates)", "count(*)")} AS beat_rate
FROM labelled GROUP BY ticker
"""

# Beat share per fiscal period.
BEAT_RATE_BY_PERIOD_SQL = f"""
WITH labelled AS ({LABELLED_RELEASES_SQL})
SELECT fiscal_year, fiscal_quarter, count(*) AS releases,
       count(*) FILTER (WHERE beat = 1) AS beats,
       {_ratio("count(*) FILTER (WHERE beat = 1)", "count(*)")} AS beat_rate,
       count(DISTINCT ticker) AS tickers
FROM labelled GROUP BY fiscal_year, fiscal_quarter
"""

# Releases ranked newest fiscal period first per ticker.
RELEASE_RECENCY_SQL = f"""
WITH releases AS ({RELEASES_SQL})
SELECT ticker, fiscal_year, fiscal_quarter, date,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC, fiscal_quarter DESC) AS INTEGER)
       AS recency
FROM releases
"""

# How close both estimates came to the reported earnings, per fiscal year.
ESTIMATE_COMPARISON_SQL = f"""
WITH errors AS (
    SELECT *, abs(eps - wallstreet_estimates) AS w, abs(eps - estimize_estimates) AS c FROM ({RELEASES_SQL})
    WHERE eps IS NOT NULL AND wallstreet_estimates IS NOT NULL AND estimize_estimates IS NOT NULL
)
SELECT fiscal_year, count(*) AS releases,
       count(*) FILTER (w - c <= -1e-10) AS wallstreet_closer, count(*) FILTER (c - w <= -1e-10) AS crowd_closer,
       count(*) FILTER (abs(w - c) < 1e-10) AS equally_close, avg(w) AS wallstreet_error, avg(c) AS crowd_error,
       count(*) FILTER (eps > wallstreet_estimates) AS wallstreet_beats, count(*) FILTER (eps > estimize_estimates) AS crowd_beats
FROM errors GROUP BY fiscal_year
"""

# Missing fiscal quarters between a ticker's first and last release.
RELEASE_GAPS_SQL = f"""
WITH releases AS ({RELEASES_SQL}),
periods AS (
    SELECT ticker, date, fiscal_year * 4 + fiscal_quarter - 1 AS p
    FROM releases WHERE fiscal_quarter BETWEEN 1 AND 4
),
spans AS (
    SELECT ticker, min(p) AS lo, max(p) AS hi FROM periods GROUP BY ticker
),
candidates AS (
    SELECT ticker, unnest(range(lo + 1, hi)) AS q FROM spans
)
SELECT c.ticker, CAST(c.q // 4 AS INTEGER) AS fiscal_year, CAST(c.q % 4 + 1 AS INTEGER) AS fiscal_quarter,
       (SELECT p2.date FROM periods p2 WHERE p2.ticker = c.ticker AND p2.p > c.q ORDER BY p2.p LIMIT 1)
       AS next_release_date
FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM periods x WHERE x.ticker = c.ticker AND x.p = c.q)
"""

# Release dates that look like placeholders or fall on days without trading.
RELEASE_DATE_QUALITY_SQL = f"""
WITH releases AS ({RELEASES_SQL}), bars AS ({BARS_SQL}),
spans AS (SELECT ticker, min(date) AS first_bar, max(date) AS last_bar FROM bars GROUP BY ticker)
SELECT r.ticker, count(*) AS releases,
       count(*) FILTER (WHERE day(r.date) = 1) AS first_of_month,
       count(*) FILTER (WHERE dayofweek(r.date) IN (0, 6)) AS weekend,
       count(*) FILTER (WHERE r.date BETWEEN s.first_bar AND s.last_bar
                        AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = r.ticker AND b.date = r.date))
       AS no_bar_that_day,
       count(*) FILTER (WHERE s.last_bar IS NULL OR r.date > s.last_bar) AS after_last_bar
FROM releases r LEFT JOIN spans s USING (ticker)
GROUP BY r.ticker
"""

# Bars attached to each labelled release.
ASOF_COVERAGE_SQL = f"""
WITH labelled AS ({LABELLED_RELEASES_SQL}), lb AS ({LABELLED_BARS_SQL})
SELECT r.ticker, r.fiscal_year, r.fiscal_quarter, r.date AS release_date,
       count(lb.date) AS bars, min(lb.date) AS first_bar_date, max(lb.date) AS last_bar_date
FROM labelled r LEFT JOIN lb
  ON lb.ticker = r.ticker AND lb.fiscal_year = r.fiscal_year AND lb.fiscal_quarter = r.fiscal_quarter
GROUP BY r.ticker, r.fiscal_year, r.fiscal_quarter, r.date
"""

# Releases and bars removed by the fiscal-year exclusion, per ticker with releases.
EXCLUDED_IMPACT_SQL = f"""
WITH releases AS ({RELEASES_SQL}), bars AS ({BARS_SQL}), lb AS ({LABELLED_BARS_SQL}),
r AS (SELECT ticker, count(*) FILTER (WHERE fiscal_year IN (1999, 2015, 2016, 2017, 2018)) AS excluded_releases
      FROM releases GROUP BY ticker),
u AS (SELECT ticker, count(*) AS usable FROM bars
      WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL GROUP BY ticker),
m AS (SELECT ticker, count(*) AS matched FROM lb GROUP BY ticker)
SELECT r.ticker, r.excluded_releases,
       CAST(coalesce(u.usable, 0) - coalesce(m.matched, 0) AS BIGINT) AS unmatched_bars,
       CAST(coalesce(m.matched, 0) AS BIGINT) AS matched_bars
FROM r LEFT JOIN u USING (ticker) LEFT JOIN m USING (ticker)
"""

# Row counts per ticker at every stage.
INGEST_ROW_COUNTS_SQL = rf"""
WITH releases AS ({RELEASES_SQL}), bars AS ({BARS_SQL}), labelled AS ({LABELLED_RELEASES_SQL}),
lb AS ({LABELLED_BARS_SQL}), features AS ({FEATURES_SQL}),
counts AS (
    SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, 'raw_rows' AS stage
    FROM price_rows
    UNION ALL SELECT ticker, 'bars' FROM bars
    UNION ALL SELECT ticker, 'releases' FROM releases
    UNION ALL SELECT ticker, 'labelled_releases' FROM labelled
    UNION ALL SELECT ticker, 'labelled_bars' FROM lb
    UNION ALL SELECT ticker, 'feature_rows' FROM features
)
SELECT ticker,
       count(*) FILTER (WHERE stage = 'raw_rows') AS raw_rows,
       count(*) FILTER (WHERE stage = 'bars') AS bars,
       count(*) FILTER (WHERE stage = 'releases') AS releases,
       count(*) FILTER (WHERE stage = 'labelled_releases') AS labelled_releases,
       count(*) FILTER (WHERE stage = 'labelled_bars') AS labelled_bars,
       count(*) FILTER (WHERE stage = 'feature_rows') AS feature_rows
FROM counts GROUP BY ticker
"""

# Watch-listed symbols with their bar, release and feature counts.
UNIVERSE_COVERAGE_SQL = f"""
WITH symbols AS ({UNIVERSE_SQL}), releases AS ({RELEASES_SQL}), bars AS ({BARS_SQL}),
features AS ({FEATURES_SQL})
SELECT s.symbol,
       (SELECT count(*) FROM bars b WHERE b.ticker = s.symbol) AS bars,
       (SELECT count(*) FROM releases r WHERE r.ticker = s.symbol) AS releases,
       (SELECT count(*) FROM features f WHERE f.ticker = s.symbol) AS feature_rows
FROM symbols s
"""

# Ticker-days delivered by several downloads.
DOWNLOAD_OVERLAP_SQL = r"""
WITH keyed AS (
    SELECT *, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS t,
           CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS d,
           CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS c,
           CASE WHEN CAST(adj_close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE adj_close END AS a
    FROM price_rows
), dated AS (
    SELECT * FROM keyed WHERE d BETWEEN DATE '2000-01-01' AND DATE '2014-12-31'
)
SELECT t AS ticker, d AS date, count(DISTINCT fetch_id) AS downloads,
       count(DISTINCT c) AS close_values, count(DISTINCT a) AS adj_close_values,
       arg_max(fetch_id, (fetched_at, fetch_id)) AS latest_fetch_id
FROM dated GROUP BY t, d HAVING count(DISTINCT fetch_id) >= 2
"""

# Every raw price row by what became of it.
QUARANTINE_SQL = r"""
WITH keyed AS (
    SELECT *, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS t,
           CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS d
    FROM price_rows
), dated AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, ticker, trade_date, open, high, low, close, volume,
                                              adj_close, fetched_at) AS copy_no
    FROM keyed WHERE d BETWEEN DATE '2000-01-01' AND DATE '2014-12-31'
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY t, d ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM dated WHERE copy_no = 1
), winners AS (
    SELECT *,
           CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS c,
           CASE WHEN CAST(adj_close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE adj_close END AS a,
           CASE WHEN CAST(open AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE open END AS o,
           CASE WHEN CAST(high AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE high END AS h,
           CASE WHEN CAST(low AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE low END AS l
    FROM firsts WHERE rn = 1
), reasons AS (
    SELECT CASE WHEN d IS NULL THEN 'bad_date' ELSE 'out_of_range' END AS reason
    FROM keyed WHERE d IS NULL OR d NOT BETWEEN DATE '2000-01-01' AND DATE '2014-12-31'
    UNION ALL SELECT 'repeat' FROM dated WHERE copy_no > 1
    UNION ALL SELECT 'superseded' FROM firsts WHERE rn > 1
    UNION ALL
    SELECT CASE WHEN volume IS NULL OR c IS NULL OR o IS NULL OR h IS NULL OR l IS NULL
                     OR (c IS DISTINCT FROM a AND (a IS NULL OR c = 0)) THEN 'unusable' ELSE 'kept' END
    FROM winners
)
SELECT reason, count(*) AS row_count FROM reasons GROUP BY reason
"""

# Share of feature rows with each flag set, per fiscal year.
FLAG_RATES_SQL = f"""
WITH features AS ({FEATURES_SQL})
SELECT yr, count(*) AS feature_rows,
       avg(CASE WHEN up_day = 1 THEN 1.0 ELSE 0.0 END) AS up_day_rate,
       avg(CASE WHEN p_over_20 = 1 THEN 1.0 ELSE 0.0 END) AS p_over_20_rate,
       avg(CASE WHEN p_over_10_ema = 1 THEN 1.0 ELSE 0.0 END) AS p_over_10_ema_rate,
       avg(CASE WHEN p_mom_1 = 1 THEN 1.0 ELSE 0.0 END) AS p_mom_1_rate,
       avg(CASE WHEN v_mom_1 = 1 THEN 1.0 ELSE 0.0 END) AS v_mom_1_rate,
       avg(CASE WHEN target = 1 THEN 1.0 ELSE 0.0 END) AS target_rate
FROM features GROUP BY yr
"""

# JSON releases against legacy CSV releases.
RECONCILIATION_SQL = f"""
WITH api AS ({LABELLED_RELEASES_SQL}), raw_legacy AS ({LEGACY_RELEASES_SQL}),
legacy AS (
    SELECT ticker, date, coalesce(eps, 0.0) AS eps, fiscal_year, fiscal_quarter, beat
    FROM raw_legacy WHERE fiscal_year NOT IN (1999, 2015, 2016, 2017, 2018)
)
SELECT coalesce(a.ticker, b.ticker) AS ticker,
       coalesce(a.fiscal_year, b.fiscal_year) AS fiscal_year,
       coalesce(a.fiscal_quarter, b.fiscal_quarter) AS fiscal_quarter,
       CASE WHEN a.ticker IS NULL THEN 0 ELSE 1 END AS in_api,
       CASE WHEN b.ticker IS NULL THEN 0 ELSE 1 END AS in_legacy,
       CASE WHEN a.ticker IS NOT NULL AND b.ticker IS NOT NULL
            THEN CAST(a.eps IS NOT DISTINCT FROM b.eps AS INTEGER) END AS eps_match,
       CASE WHEN a.ticker IS NOT NULL AND b.ticker IS NOT NULL
            THEN CAST(a.beat IS NOT DISTINCT FROM b.beat AS INTEGER) END AS beat_match,
       CASE WHEN a.ticker IS NOT NULL AND b.ticker IS NOT NULL
            THEN CAST(a.date IS NOT DISTINCT FROM b.date AS INTEGER) END AS date_match
FROM api a FULL JOIN legacy b
  ON a.ticker = b.ticker AND a.fiscal_year = b.fiscal_year AND a.fiscal_quarter = b.fiscal_quarter
"""

_BAR_LAGS = f"""
lb AS ({LABELLED_BARS_SQL}),
lags AS (
    SELECT *,
           lag(close, 1) OVER w AS c1, lag(close, 2) OVER w AS c2, lag(close, 3) OVER w AS c3,
           lag(volume, 1) OVER w AS v1
    FROM lb WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
"""

# Majority of bars ending three straight rises, per quarter.
THREE_DAY_RISE_SQL = f"""
WITH {_BAR_LAGS},
s AS (SELECT ticker, fiscal_year, fiscal_quarter,
             CASE WHEN c3 IS NULL THEN NULL WHEN close > c1 AND c1 > c2 AND c2 > c3 THEN 1 ELSE 0 END AS r3
      FROM lags)
SELECT ticker, fiscal_year AS yr, fiscal_quarter AS qtr,
       CAST(CASE WHEN 2 * sum(r3) > count(r3) THEN 1 ELSE 0 END AS INTEGER) AS p_mom_3
FROM s GROUP BY ticker, fiscal_year, fiscal_quarter
"""

# Bars on which both price and volume rose, per quarter.
PRICE_VOLUME_RISE_SQL = f"""
WITH {_BAR_LAGS}
SELECT ticker, fiscal_year AS yr, fiscal_quarter AS qtr,
       count(*) FILTER (WHERE close > c1 AND volume > v1) AS pv_up_days
FROM lags GROUP BY ticker, fiscal_year, fiscal_quarter
"""

# Bars on which on-balance volume rose, per quarter (explicit running sum).
OBV_UP_DAYS_SQL = f"""
WITH {_BAR_LAGS},
obv AS (
    SELECT *, sum(CASE WHEN c1 IS NULL THEN 0 ELSE volume * sign(close - c1) END)
                  OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS obv
    FROM lags
),
steps AS (
    SELECT *, obv > lag(obv) OVER (PARTITION BY ticker ORDER BY date) AS up FROM obv
)
SELECT ticker, fiscal_year AS yr, fiscal_quarter AS qtr, count(*) FILTER (WHERE up) AS obv_up_days
FROM steps GROUP BY ticker, fiscal_year, fiscal_quarter
"""


def _text(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), '')"


# Quote file lines per ticker: header, then bars by date.
QUOTE_LINES_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT ticker, 1 AS line_no, 'ticker,date,time,open,high,low,close,volume' AS line
FROM (SELECT DISTINCT ticker FROM bars)
UNION ALL
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) + 1 AS INTEGER),
       concat_ws(',', ticker, strftime(date, '%Y-%m-%d'), '00:00:00',
                 {_text("open")}, {_text("high")}, {_text("low")}, {_text("close")}, {_text("volume")})
FROM bars
"""

# Feature file lines per ticker (line order is free).
FEATURE_LINES_SQL = f"""
WITH features AS ({FEATURES_SQL})
SELECT ticker, 'yr,qtr,up_day,p_over_20,p_over_10_ema,p_mom_1,v_mom_1,target' AS line
FROM (SELECT DISTINCT ticker FROM features)
UNION ALL
SELECT ticker, concat_ws(',', yr, qtr, up_day, p_over_20, p_over_10_ema, p_mom_1, v_mom_1, target)
FROM features
"""

# Labelled bar file lines per ticker: header, then bars by date.
LABELLED_BAR_LINES_SQL = f"""
WITH lb AS ({LABELLED_BARS_SQL})
SELECT ticker, 1 AS line_no, 'date,ticker,open,high,low,close,volume,fiscal_year,fiscal_quarter,beat' AS line
FROM (SELECT DISTINCT ticker FROM lb)
UNION ALL
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) + 1 AS INTEGER),
       concat_ws(',', strftime(date, '%Y-%m-%d'), ticker, {_text("open")}, {_text("high")}, {_text("low")},
                 {_text("close")}, {_text("volume")}, fiscal_year, fiscal_quarter, beat)
FROM lb
"""

# Headerless training-set lines, one per feature row.
TRAINING_SET_LINES_SQL = f"""
WITH features AS ({FEATURES_SQL})
SELECT concat_ws(',', yr, qtr, up_day, p_over_20, p_over_10_ema, p_mom_1, v_mom_1, target) AS line
FROM features
"""

# Feature rows of watch-listed tickers only.
WATCHED_FEATURES_SQL = rf"""
WITH features AS ({FEATURES_SQL}),
watched AS (
    SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS ticker FROM watchlist
)
SELECT f.* FROM features f WHERE f.ticker IN (SELECT ticker FROM watched)
"""

# Each ticker's bar with the greatest date (null close or volume kept).
LATEST_BAR_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT ticker, date, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM bars
) WHERE rn = 1
"""


def _grid_sql(periods=(5, 10, 20, 50), lookback: int = 2000) -> str:
    """Majority flags over SMA, EMA and momentum for each period (2,000-bar EMA lookback)."""
    diffs = ",\n           ".join(
        f"sum(pow({p - 1}.0 / {p + 1}.0, t.n - j.n) * CAST(t.close - j.close AS DOUBLE)) AS diff_{p}"
        for p in periods
    )
    windows = ",\n           ".join(
        f"sum(s.close) OVER (PARTITION BY s.ticker ORDER BY s.date ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW)"
        f" AS sum_{p}, s.close - lag(s.close, {p}) OVER (PARTITION BY s.ticker ORDER BY s.date) AS mom_{p}"
        for p in periods
    )
    flags = ",\n           ".join(
        f"CASE WHEN n >= {p} AND close * {p} > sum_{p} THEN 1 ELSE 0 END AS sma_{p}, "
        f"CASE WHEN n >= {p - 1} AND diff_{p} > 0 THEN 1 ELSE 0 END AS ema_{p}, "
        f"CASE WHEN mom_{p} IS NULL THEN NULL WHEN mom_{p} > 0 THEN 1 ELSE 0 END AS mom_{p}"
        for p in periods
    )
    majorities = ",\n       ".join(
        f"CAST(CASE WHEN 2 * sum({k}_{p}) > count({k}_{p}) THEN 1 ELSE 0 END AS INTEGER) AS {name}"
        for p in periods
        for k, name in (("sma", f"p_over_sma_{p}"), ("ema", f"p_over_ema_{p}"), ("mom", f"p_mom_{p}"))
    )
    return f"""
WITH labelled_bars AS ({LABELLED_BARS_SQL}),
series AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM labelled_bars),
ema_parts AS (
    SELECT t.ticker, t.date,
           {diffs}
    FROM series t JOIN series j ON j.ticker = t.ticker AND j.n BETWEEN t.n - {lookback} AND t.n
    GROUP BY t.ticker, t.date
),
signals AS (
    SELECT s.*, e.* EXCLUDE (ticker, date),
           {windows}
    FROM series s JOIN ema_parts e USING (ticker, date)
),
flags AS (
    SELECT ticker, fiscal_year, fiscal_quarter, beat,
           {flags}
    FROM signals
)
SELECT ticker, fiscal_year AS yr, fiscal_quarter AS qtr,
       {majorities},
       CAST(max(beat) AS INTEGER) AS target
FROM flags GROUP BY ticker, fiscal_year, fiscal_quarter
"""


# Majority flags over the default grid of indicators and periods.
FEATURE_GRID_SQL = _grid_sql()
