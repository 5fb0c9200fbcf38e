"""DuckDB statements that state what the portfolio jobs return.

Each constant is one SQL statement over the input tables registered as views
under their names (``outlet_figures``, ``outlet_cohorts``, ``saved_views``,
``feed_headers``). They are independent restatements of the rules, used by the
tests to check the Spark jobs; nothing in the library executes them.

The statements share common table expressions, assembled here from the same
column lists the jobs use.
"""

from __future__ import annotations

from outletlens import presets

_SPACES = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_NUM = r"'^\$?([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(%?)$'"
_TOKENS = ", ".join(f"'{t}'" for t in presets.MISSING_TOKENS)


def _trim(col: str) -> str:
    return f"trim({col}, {_SPACES})"


def _num(col: str) -> str:
    s = f"replace({_trim(col)}, ',', '')"
    body = f"regexp_extract({s}, {_NUM}, 1)"
    pct = f"regexp_extract({s}, {_NUM}, 2)"
    value = f"(CASE WHEN {body} <> '' THEN TRY_CAST({body} AS DOUBLE) END)"
    return f"(CASE WHEN {pct} = '%' THEN {value} / 1e2 ELSE {value} END)"


def _measure(col: str) -> str:
    v = _num(col)
    if col in presets.COUNT_MEASURES:
        return f"(CASE WHEN ({v}) % 1 = 0 THEN TRY_CAST({v} AS BIGINT) END)"
    return v


def _category(col: str) -> str:
    return f"NULLIF({_trim(col)}, '')"


def _bad(col: str) -> str:
    t = _trim(col)
    return (f"(CASE WHEN {col} IS NOT NULL AND lower({t}) NOT IN ({_TOKENS}) "
            f"AND {_measure(col)} IS NULL THEN 1 ELSE 0 END)")


_MEASURE_LIST = ", ".join(presets.MEASURES)
_CLEANED_LIST = ", ".join([presets.KEY, *presets.TEXT_COLUMNS, *presets.MEASURES, "as_of", "source_id"])

PARSED_CTE = (
    "parsed AS (SELECT CAST(restaurantid AS BIGINT) AS restaurantid, restaurantname, "
    + ", ".join(f"{_category(c)} AS {c}" for c in presets.CATEGORIES) + ", "
    + ", ".join(f"{_measure(m)} AS {m}" for m in presets.MEASURES) + ", "
    + "CAST(as_of AS DATE) AS as_of, loaded_at, CAST(batch_id AS BIGINT) AS batch_id, "
    + "CAST(source_id AS INTEGER) AS source_id, CAST(line_no AS INTEGER) AS line_no, "
    + "CAST(" + " + ".join(_bad(m) for m in presets.MEASURES) + " AS INTEGER) AS bad_cells "
    + "FROM outlet_figures)"
)

CLEANED_CTE = (
    f"cleaned AS (SELECT {_CLEANED_LIST} FROM parsed "
    "QUALIFY row_number() OVER (PARTITION BY restaurantid "
    "ORDER BY as_of DESC, loaded_at DESC, batch_id DESC, line_no DESC) = 1)"
)

FEATURED_CTE = (
    "kpi0 AS (SELECT *, "
    "monthlyorders * growthfactor AS scale_score, "
    "1 - (cogsrate + opexrate) AS cost_discipline_score, "
    "ue_share + dd_share AS aggregator_dependence, "
    "CASE WHEN monthlyorders = 0 THEN 0.0 ELSE deliveryradiuskm / monthlyorders END AS expansion_headroom, "
    "instorerevenue + ubereatsrevenue + doordashrevenue + selfdeliveryrevenue AS total_revenue, "
    "instorenetprofit + ubereatsnetprofit + doordashnetprofit + selfdeliverynetprofit AS total_net_profit, "
    "aov * (instorenetprofit + ubereatsnetprofit + doordashnetprofit + selfdeliverynetprofit) AS rq_x "
    "FROM cleaned), "
    "rq AS (SELECT avg(rq_x) AS m, stddev_pop(rq_x) AS s FROM kpi0), "
    f"featured AS (SELECT {_CLEANED_LIST}, scale_score, cost_discipline_score, aggregator_dependence, "
    "expansion_headroom, "
    "CASE WHEN rq.s = 0 THEN (CASE WHEN rq_x IS NOT NULL THEN 0.0 END) ELSE (rq_x - rq.m) / rq.s END "
    "AS revenue_quality_score, total_revenue, total_net_profit, "
    "CASE WHEN total_revenue IS NULL OR total_revenue = 0 THEN 0.0 "
    "ELSE (ubereatsrevenue + doordashrevenue + selfdeliveryrevenue) / total_revenue END AS delivery_revenue_mix, "
    "instoreshare AS instore_reliance FROM kpi0, rq)"
)


def _bounds_select() -> str:
    parts = []
    for _, kpi, transform, _ in presets.GPI_COMPONENTS:
        parts.append(f"quantile_cont({kpi}, 0.05) AS {kpi}_lo")
        parts.append(f"quantile_cont({kpi}, 0.95) AS {kpi}_hi")
        if transform == "balanced":
            parts.append(f"quantile_cont({kpi}, 0.60) AS {kpi}_t")
    for name, kpi, p in presets.ACTION_THRESHOLDS:
        parts.append(f"quantile_cont({kpi}, {p}) AS {name}")
    return ", ".join(parts)


def _norm(kpi: str, transform: str) -> str:
    lo, hi, t = f"b.{kpi}_lo", f"b.{kpi}_hi", f"b.{kpi}_t"
    degenerate = f"({lo} IS NULL OR {hi} IS NULL OR abs({hi} - {lo}) <= 1e-8 + 1e-5 * abs({lo}))"
    c = f"least(greatest({kpi}, {lo}), {hi})"
    if transform == "balanced":
        den = f"greatest(abs({t} - {lo}), abs({hi} - {t}))"
        value = f"least(greatest(1 - abs({c} - {t}) / {den}, 0.0), 1.0)"
        return (f"CASE WHEN {degenerate} THEN 0.5 WHEN {den} <= 1e-8 THEN 0.5 "
                f"WHEN {kpi} IS NULL THEN 0.5 ELSE {value} END")
    value = f"({c} - {lo}) / ({hi} - {lo})"
    if transform == "minmax_inverted":
        value = f"1 - {value}"
    return f"CASE WHEN {degenerate} THEN 0.5 WHEN {kpi} IS NULL THEN 0.5 ELSE {value} END"


_NORMS = ", ".join(f"{_norm(kpi, tr)} AS {out}" for out, kpi, tr, _ in presets.GPI_COMPONENTS)
_WEIGHTED = " + ".join(f"{w} * {out}" for out, _, _, w in presets.GPI_COMPONENTS)
_NORM_NAMES = ", ".join(out for out, _, _, _ in presets.GPI_COMPONENTS)
_FEATURED_LIST = _CLEANED_LIST + ", " + ", ".join(presets.KPIS)

SCORED_CTE = (
    f"b AS (SELECT {_bounds_select()} FROM featured), "
    f"normed AS (SELECT featured.*, {_NORMS} FROM featured, b), "
    f"raw_scored AS (SELECT *, round_even(least(greatest(({_WEIGHTED}) * 1e2, 0.0), 100.0) * 1e2, 0) / 1e2 "
    "AS gpi_score FROM normed), "
    f"scored AS (SELECT {_FEATURED_LIST}, {_NORM_NAMES}, gpi_score, "
    "CASE WHEN gpi_score >= 70 THEN 'High Potential' WHEN gpi_score >= 45 THEN 'Moderate Potential' "
    "ELSE 'Caution Zone' END AS gpi_band, "
    "CAST(dense_rank() OVER (ORDER BY gpi_score DESC) AS INTEGER) AS gpi_rank FROM raw_scored)"
)


def _archetype_ctes(labelling: str) -> str:
    metrics = presets.PROFILE_METRICS
    cluster_means = ", ".join(f"avg(CAST({m} AS DOUBLE)) AS {m}" for m in metrics)
    overall = ", ".join(f"avg(CAST({m} AS DOUBLE)) AS {m}_m, stddev_pop(CAST({m} AS DOUBLE)) AS {m}_s"
                        for m in metrics)
    zs = ", ".join(
        f"coalesce(CASE WHEN o.{m}_s = 0 THEN NULL ELSE (c.{m} - o.{m}_m) / o.{m}_s END, 0.0) AS z_{m}"
        for m in presets.MAJOR_KPIS + ["sd_share"]
    )
    rule = (
        "CASE WHEN z_scale_score > 0.4 AND least(z_cost_discipline_score, z_total_net_profit, "
        "z_revenue_quality_score) < -0.3 THEN 'High-Growth / High-Risk' "
        "WHEN z_expansion_headroom > 0.45 AND z_total_net_profit < -0.2 THEN 'Overextended, Low Return' "
        "WHEN z_aggregator_dependence > 0.25 AND z_delivery_revenue_mix > 0.2 AND "
        "least(z_total_net_profit, z_revenue_quality_score) < 0 THEN 'Aggregator-Dependent Low Margin' "
        "WHEN greatest(z_sd_share, z_delivery_revenue_mix) > 0.25 AND z_total_net_profit > 0.4 AND "
        "z_cost_discipline_score > 0.2 AND z_scale_score > 0.2 THEN 'Scalable Self-Delivery Leaders' "
        "WHEN z_instore_reliance > 0.4 AND z_aggregator_dependence < -0.2 AND z_total_net_profit > -0.1 "
        "THEN 'Stable Local Performers' "
        "WHEN z_total_net_profit > 0.5 AND z_cost_discipline_score > 0.2 AND z_scale_score > 0.25 "
        "THEN 'Scalable Profit Leaders' "
        "WHEN z_scale_score < -0.25 AND z_total_net_profit > 0 THEN 'Lean Niche Operators' "
        "ELSE 'Mixed Transition Operators' END"
    )
    return (
        f"labels AS (SELECT restaurantid, min(cluster) AS cluster FROM outlet_cohorts "
        f"WHERE labelling = '{labelling}' GROUP BY restaurantid), "
        "labelled AS (SELECT f.*, CAST(l.cluster AS INTEGER) AS cluster_id FROM featured f "
        "JOIN labels l USING (restaurantid)), "
        f"cmeans AS (SELECT cluster_id, {cluster_means} FROM labelled GROUP BY cluster_id), "
        f"omeans AS (SELECT {overall} FROM labelled), "
        f"zrows AS (SELECT c.cluster_id, {zs} FROM cmeans c, omeans o), "
        f"named AS (SELECT cluster_id, {rule} AS archetype FROM zrows), "
        "archetypes AS (SELECT cluster_id, archetype, CASE WHEN count(*) OVER (PARTITION BY archetype) > 1 "
        "THEN archetype || ' (Cluster ' || CAST(cluster_id AS VARCHAR) || ')' ELSE archetype END "
        "AS cluster_label_name FROM named)"
    )


def _final_cte() -> str:
    hi, mo = "gpi_band = 'High Potential'", "gpi_band = 'Moderate Potential'"
    t = "t"
    action = (
        f"CASE WHEN {hi} AND cluster_label_name = 'Scalable Profit Leaders' AND cost_discipline_score >= {t}.cost_p65 "
        f"AND revenue_quality_score >= {t}.quality_p65 AND aggregator_dependence <= {t}.agg_p70 THEN 'Scale Aggressively' "
        f"WHEN {hi} AND (coalesce(cluster_label_name = 'High-Growth / High-Risk', false) "
        f"OR coalesce(cost_discipline_score < {t}.cost_p35, false) OR coalesce(aggregator_dependence > {t}.agg_p85, false)) "
        "THEN 'Expand Carefully' "
        f"WHEN {hi} AND aggregator_dependence > {t}.agg_p70 AND delivery_revenue_mix > {t}.mix_p70 "
        f"AND instore_reliance < {t}.instore_p30 THEN 'Rebalance Channels' "
        f"WHEN {hi} THEN 'Scale Aggressively' "
        f"WHEN {mo} AND (coalesce(cluster_label_name = 'Aggregator-Dependent Low Margin', false) "
        f"OR coalesce(aggregator_dependence > {t}.agg_p70 AND delivery_revenue_mix > {t}.mix_p70, false)) "
        "THEN 'Rebalance Channels' "
        f"WHEN {mo} AND (coalesce(cost_discipline_score < {t}.cost_p35, false) "
        f"OR coalesce(revenue_quality_score < {t}.quality_p35, false)) THEN 'Optimize' "
        f"WHEN {mo} AND expansion_headroom > {t}.headroom_p70 THEN 'Expand Carefully' "
        f"WHEN {mo} THEN 'Optimize' "
        f"WHEN coalesce(cost_discipline_score < {t}.cost_p35, false) OR coalesce(revenue_quality_score < "
        f"{t}.quality_p35, false) OR coalesce(cluster_label_name = 'High-Growth / High-Risk', false) "
        "THEN 'Stabilize Operations' "
        f"WHEN aggregator_dependence > {t}.agg_p70 THEN 'Rebalance Channels' "
        "ELSE 'Optimize' END"
    )
    return (
        "t AS (SELECT " + ", ".join(f"quantile_cont({kpi}, {p}) AS {name}"
                                    for name, kpi, p in presets.ACTION_THRESHOLDS) + " FROM featured), "
        "final AS (SELECT s.*, CAST(l.cluster AS INTEGER) AS selected_cluster, a.cluster_label_name, "
        f"{action} AS strategy_recommendation FROM scored s LEFT JOIN labels l USING (restaurantid) "
        "LEFT JOIN archetypes a ON a.cluster_id = l.cluster, t)"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


_BASE = (PARSED_CTE, CLEANED_CTE)
_FEAT = (*_BASE, FEATURED_CTE)
_SCORE = (*_FEAT, SCORED_CTE)


def _final_ctes(labelling: str = presets.DEFAULT_LABELLING) -> tuple[str, ...]:
    return (*_SCORE, _archetype_ctes(labelling), _final_cte())


# -- statements ----------------------------------------------------------------------

INGEST_OUTLET_FEED_SQL = _with(*_BASE) + "SELECT * FROM cleaned"

PARSE_OUTLET_FIGURES_SQL = _with(PARSED_CTE) + (
    f"SELECT restaurantid, restaurantname, {', '.join(presets.CATEGORIES)}, {_MEASURE_LIST}, as_of, loaded_at, "
    "batch_id, source_id, line_no, bad_cells FROM parsed"
)

ENGINEER_OUTLET_KPIS_SQL = _with(*_FEAT) + "SELECT * FROM featured"

SCORE_GROWTH_INDEX_SQL = _with(*_SCORE) + (
    f"SELECT restaurantid, {_NORM_NAMES}, gpi_score, gpi_band, gpi_rank FROM scored"
)

ACTION_THRESHOLDS_SQL = _with(*_FEAT) + (
    "SELECT " + ", ".join(f"quantile_cont({kpi}, {p}) AS {name}" for name, kpi, p in presets.ACTION_THRESHOLDS)
    + " FROM featured"
)

STANDARDIZE_FEED_HEADERS_SQL = (
    "WITH std AS (SELECT CAST(header_id AS BIGINT) AS header_id, CAST(source_id AS INTEGER) AS source_id, "
    "CAST(position AS INTEGER) AS position, "
    "regexp_replace(replace(lower(header_text), ' ', '_'), '[^a-z0-9_]', '', 'g') AS standard_name "
    "FROM feed_headers), exp AS (SELECT * FROM (VALUES "
    + ", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(presets.FEED_COLUMNS))
    + ") AS e(position, expected_name)) "
    "SELECT header_id, source_id, position, standard_name, "
    "count(*) OVER (PARTITION BY source_id, standard_name) > 1 AS collides, expected_name, "
    "coalesce(standard_name = expected_name, false) AS matches FROM std LEFT JOIN exp USING (position)"
)

MEASURE_QUALITY_AUDIT_SQL = _with(*_BASE) + (
    "SELECT column_name, CAST(missing AS BIGINT) AS missing, CAST(outlets AS BIGINT) AS outlets, "
    "missing / outlets AS missing_share FROM (SELECT count(*) AS outlets, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in presets.TEXT_COLUMNS + presets.MEASURES)
    + " FROM cleaned) UNPIVOT (missing FOR column_name IN ("
    + ", ".join(presets.TEXT_COLUMNS + presets.MEASURES) + "))"
)

RATE_RANGE_AUDIT_SQL = _with(*_BASE) + (
    "SELECT source_id, column_name, min_value, max_value, CASE WHEN max_value IS NULL THEN 'no values' "
    "WHEN max_value <= 1 THEN 'decimal' WHEN max_value <= 100 THEN 'percent' ELSE 'unexpected' END AS verdict "
    "FROM (" + " UNION ALL ".join(
        f"SELECT source_id, '{c}' AS column_name, min({c}) AS min_value, max({c}) AS max_value "
        f"FROM cleaned GROUP BY source_id" for c in presets.RATE_COLUMNS) + ")"
)

MONTH_CORRECTIONS_SQL = (
    "WITH lines AS (SELECT DISTINCT ON (batch_id, line_no) restaurantid, as_of, batch_id, line_no, loaded_at, "
    "source_id FROM outlet_figures) "
    "SELECT CAST(restaurantid AS BIGINT) AS restaurantid, CAST(as_of AS DATE) AS as_of, "
    "CAST(count(*) AS BIGINT) AS versions, CAST(count(DISTINCT source_id) AS BIGINT) AS sources, "
    "min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, "
    "CAST(arg_max(batch_id, (loaded_at, batch_id, line_no)) AS BIGINT) AS winner_batch_id, "
    "CAST(arg_max(line_no, (loaded_at, batch_id, line_no)) AS INTEGER) AS winner_line_no "
    "FROM lines GROUP BY restaurantid, as_of HAVING count(*) >= 2"
)

LATE_FEED_LINES_SQL = (
    "WITH lines AS (SELECT DISTINCT ON (batch_id, line_no) restaurantid, as_of, batch_id, line_no, loaded_at "
    "FROM outlet_figures), "
    "pairs AS (SELECT l.batch_id, l.line_no, l.restaurantid, l.as_of, l.loaded_at, "
    "max(o.as_of) FILTER (WHERE o.loaded_at < l.loaded_at) AS newer_as_of, min(o.loaded_at) AS first_newer "
    "FROM lines l JOIN outlet_figures o ON o.restaurantid = l.restaurantid AND o.as_of > l.as_of "
    "GROUP BY ALL) "
    "SELECT CAST(batch_id AS BIGINT) AS batch_id, CAST(line_no AS INTEGER) AS line_no, "
    "CAST(restaurantid AS BIGINT) AS restaurantid, CAST(as_of AS DATE) AS as_of, loaded_at, "
    "CAST(newer_as_of AS DATE) AS newer_as_of, "
    "CAST(floor((epoch_us(loaded_at) - epoch_us(first_newer)) / 86400000000) AS INTEGER) AS lag_days "
    "FROM pairs WHERE newer_as_of IS NOT NULL"
)

LABELLING_ALIGNMENT_AUDIT_SQL = _with(*_BASE) + (
    ", ids AS (SELECT DISTINCT restaurantid FROM cleaned), "
    "per_id AS (SELECT labelling, restaurantid, count(*) AS n, count(DISTINCT cluster) AS k "
    "FROM outlet_cohorts GROUP BY ALL), "
    "dist AS (SELECT labelling, count(*) AS d FROM (SELECT DISTINCT * FROM outlet_cohorts) GROUP BY labelling), "
    "cov AS (SELECT labelling, count(DISTINCT cluster) AS clusters FROM outlet_cohorts JOIN ids USING "
    "(restaurantid) GROUP BY labelling), "
    "s AS (SELECT labelling, count(*) AS labelled, count(ids.restaurantid) AS covered, "
    "count(*) - count(ids.restaurantid) AS orphans, sum(n) AS rows, count(*) FILTER (WHERE k > 1) AS conflicting "
    "FROM per_id LEFT JOIN ids USING (restaurantid) GROUP BY labelling) "
    "SELECT labelling, CAST(labelled AS BIGINT) AS labelled, CAST(covered AS BIGINT) AS covered, "
    "CAST((SELECT count(*) FROM ids) - covered AS BIGINT) AS unlabelled, CAST(orphans AS BIGINT) AS orphans, "
    "CAST(rows - d AS BIGINT) AS repeated_rows, CAST(conflicting AS BIGINT) AS conflicting_ids, "
    "CAST(coalesce(clusters, 0) AS BIGINT) AS clusters, "
    "((SELECT count(*) FROM ids) - covered = 0 AND conflicting = 0 AND coalesce(clusters, 0) >= 2) AS usable "
    "FROM s LEFT JOIN dist USING (labelling) LEFT JOIN cov USING (labelling)"
)

ACTION_BAND_CROSSTAB_SQL = _with(*_final_ctes()) + (
    "SELECT a.strategy_recommendation, "
    "CAST(count(f.restaurantid) FILTER (WHERE gpi_band = 'High Potential') AS BIGINT) AS high_potential_count, "
    "CAST(count(f.restaurantid) FILTER (WHERE gpi_band = 'Moderate Potential') AS BIGINT) AS "
    "moderate_potential_count, "
    "CAST(count(f.restaurantid) FILTER (WHERE gpi_band = 'Caution Zone') AS BIGINT) AS caution_zone_count "
    "FROM (VALUES " + ", ".join(f"('{a}', {i})" for i, a in enumerate(presets.ACTIONS))
    + ") AS a(strategy_recommendation, ord) LEFT JOIN final f USING (strategy_recommendation) "
    "GROUP BY a.strategy_recommendation, a.ord ORDER BY a.ord"
)

TOP_OUTLETS_SQL = _with(*_final_ctes()) + (
    "SELECT CAST(row_number() OVER (ORDER BY gpi_score DESC, restaurantid) AS INTEGER) AS gpi_rank, "
    "restaurantid, restaurantname, cuisinetype, segment, subregion, gpi_score, gpi_band, cluster_label_name, "
    "strategy_recommendation, total_revenue, total_net_profit, cost_discipline_score, aggregator_dependence "
    "FROM final ORDER BY gpi_score DESC, restaurantid LIMIT 25"
)

BAND_DISTRIBUTION_SQL = _with(*_SCORE) + (
    ", allrows AS (SELECT count(*) AS n FROM scored) "
    "SELECT b.gpi_band, CAST(count(s.restaurantid) AS BIGINT) AS restaurant_count, "
    "coalesce(count(s.restaurantid) * 1e2 / nullif((SELECT n FROM allrows), 0), 0.0) AS share_pct, "
    "avg(s.gpi_score) AS mean_score, min(s.gpi_score) AS min_score, max(s.gpi_score) AS max_score "
    "FROM (VALUES ('High Potential', 0), ('Moderate Potential', 1), ('Caution Zone', 2), ('All', 3)) "
    "AS b(gpi_band, ord) LEFT JOIN scored s ON (b.gpi_band = 'All' OR s.gpi_band = b.gpi_band) "
    "GROUP BY b.gpi_band, b.ord ORDER BY b.ord"
)

RISK_COUNTERS_OVERALL_SQL = _with(*_final_ctes()) + (
    "SELECT CAST(NULL AS BIGINT) AS view_id, "
    "CAST(count(*) FILTER (WHERE gpi_band = 'High Potential') AS BIGINT) AS high_potential, "
    "CAST(count(*) FILTER (WHERE aggregator_dependence >= 0.75) AS BIGINT) AS high_dependence, "
    "CAST(count(*) FILTER (WHERE total_net_profit <= 0) AS BIGINT) AS no_profit FROM final"
)

SAVED_VIEW_MATCHES_SQL = _with(*_final_ctes()) + (
    ", v AS (SELECT view_id, NULLIF(lower(trim(search_text, " + _SPACES + ")), '') AS needle, subregion AS f_sub, "
    "cuisinetype AS f_cui, segment AS f_seg, gpi_band AS f_band FROM saved_views) "
    "SELECT CAST(v.view_id AS BIGINT) AS view_id, f.restaurantid FROM v JOIN final f ON "
    "(v.needle IS NULL OR coalesce(contains(lower(f.restaurantname), v.needle), false) "
    "OR contains(CAST(f.restaurantid AS VARCHAR), v.needle)) "
    "AND (v.f_sub IS NULL OR v.f_sub = 'All' OR coalesce(f.subregion = v.f_sub, false)) "
    "AND (v.f_cui IS NULL OR v.f_cui = 'All' OR coalesce(f.cuisinetype = v.f_cui, false)) "
    "AND (v.f_seg IS NULL OR v.f_seg = 'All' OR coalesce(f.segment = v.f_seg, false)) "
    "AND (v.f_band IS NULL OR v.f_band = 'All' OR coalesce(f.gpi_band = v.f_band, false))"
)

# Statements by the job they check.
STATEMENTS = {
    "ingest_outlet_feed": INGEST_OUTLET_FEED_SQL,
    "parse_outlet_figures": PARSE_OUTLET_FIGURES_SQL,
    "engineer_outlet_kpis": ENGINEER_OUTLET_KPIS_SQL,
    "score_growth_index": SCORE_GROWTH_INDEX_SQL,
    "action_thresholds": ACTION_THRESHOLDS_SQL,
    "standardize_feed_headers": STANDARDIZE_FEED_HEADERS_SQL,
    "measure_quality_audit": MEASURE_QUALITY_AUDIT_SQL,
    "rate_range_audit": RATE_RANGE_AUDIT_SQL,
    "month_corrections": MONTH_CORRECTIONS_SQL,
    "late_feed_lines": LATE_FEED_LINES_SQL,
    "labelling_alignment_audit": LABELLING_ALIGNMENT_AUDIT_SQL,
    "action_band_crosstab": ACTION_BAND_CROSSTAB_SQL,
    "top_outlets": TOP_OUTLETS_SQL,
    "band_distribution": BAND_DISTRIBUTION_SQL,
    "saved_view_matches": SAVED_VIEW_MATCHES_SQL,
}


# -- month by month: every statistic taken within the month ---------------------------

def _monthly_ctes() -> tuple[str, ...]:
    current = (
        f"mcleaned AS (SELECT {_CLEANED_LIST} FROM parsed "
        "QUALIFY row_number() OVER (PARTITION BY restaurantid, as_of "
        "ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1)"
    )
    featured = (
        FEATURED_CTE.replace("FROM cleaned)", "FROM mcleaned)")
        .replace("rq AS (SELECT avg(rq_x) AS m, stddev_pop(rq_x) AS s FROM kpi0)",
                 "rq AS (SELECT as_of AS rq_as_of, avg(rq_x) AS m, stddev_pop(rq_x) AS s FROM kpi0 GROUP BY as_of)")
        .replace("FROM kpi0, rq)", "FROM kpi0 JOIN rq ON rq.rq_as_of = kpi0.as_of)")
        .replace("featured AS (", "mfeatured AS (")
    )
    bounds = (f"mb AS (SELECT as_of AS b_as_of, {_bounds_select()} FROM mfeatured GROUP BY as_of)")
    norms = _NORMS.replace("b.", "mb.")
    scored = (
        f"mnormed AS (SELECT mfeatured.*, {norms} FROM mfeatured JOIN mb ON mb.b_as_of = mfeatured.as_of), "
        f"mscores AS (SELECT *, round_even(least(greatest(({_WEIGHTED}) * 1e2, 0.0), 100.0) * 1e2, 0) / 1e2 "
        "AS gpi_score FROM mnormed), "
        "monthly AS (SELECT *, CASE WHEN gpi_score >= 70 THEN 'High Potential' WHEN gpi_score >= 45 "
        "THEN 'Moderate Potential' ELSE 'Caution Zone' END AS gpi_band FROM mscores)"
    )
    return (PARSED_CTE, current, featured, bounds, scored)


MONTHLY_PORTFOLIO_CARDS_SQL = _with(*_monthly_ctes()) + (
    "SELECT as_of, CAST(count(*) AS BIGINT) AS outlets, avg(gpi_score) AS avg_gpi_score, "
    "quantile_cont(gpi_score, 0.5) AS median_gpi_score, "
    "CAST(count(*) FILTER (WHERE gpi_band = 'High Potential') AS BIGINT) AS high_potential_count, "
    "CAST(count(*) FILTER (WHERE gpi_band = 'Caution Zone') AS BIGINT) AS caution_zone_count, "
    "avg(total_revenue) AS avg_total_revenue, avg(total_net_profit) AS avg_total_net_profit "
    "FROM monthly GROUP BY as_of ORDER BY as_of"
)

BAND_MIGRATION_SQL = _with(*_monthly_ctes()) + (
    "SELECT m.as_of, p.gpi_band AS from_band, m.gpi_band AS to_band, CAST(count(*) AS BIGINT) AS outlets "
    "FROM monthly m JOIN monthly p ON p.restaurantid = m.restaurantid "
    "AND p.as_of = CAST(m.as_of - INTERVAL 1 MONTH AS DATE) GROUP BY ALL"
)

OUTLET_SCORE_HISTORY_SQL = _with(*_monthly_ctes()) + (
    "SELECT restaurantid, as_of, gpi_score, gpi_band, "
    "lag(as_of) OVER (PARTITION BY restaurantid ORDER BY as_of) AS previous_as_of, "
    "gpi_score - lag(gpi_score) OVER (PARTITION BY restaurantid ORDER BY as_of) AS score_change FROM monthly"
)

STATEMENTS.update({
    "monthly_portfolio_cards": MONTHLY_PORTFOLIO_CARDS_SQL,
    "band_migration": BAND_MIGRATION_SQL,
    "outlet_score_history": OUTLET_SCORE_HISTORY_SQL,
})


# -- portfolio summaries over the final table ------------------------------------------------------

_FINAL = _with(*_final_ctes())
_R3 = "round_even({x} * 1e3, 0) / 1e3"
_R2 = "round_even({x} * 1e2, 0) / 1e2"


def _r(x: str, places: int) -> str:
    return (_R3 if places == 3 else _R2).format(x=x)


def _dominant(table: str, group: list[str], col: str, alias: str) -> str:
    """CTE body: the most frequent non-null ``col`` per group, smallest on a tie."""
    g = ", ".join(group)
    return (f"{alias} AS (SELECT {g}, {col} AS {alias}_v FROM (SELECT {g}, {col}, count(*) AS c FROM {table} "
            f"WHERE {col} IS NOT NULL GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY {g} "
            f"ORDER BY c DESC, {col}) = 1)")


BAND_SUMMARY_SQL = _with(*_SCORE) + (
    "SELECT gpi_band, CAST(count(*) AS BIGINT) AS restaurant_count, "
    + ", ".join(_r(f"{f}(gpi_score)", 3) + f" AS {f}_gpi_score" for f in ("avg", "min", "max")) + ", "
    + ", ".join(_r(f"avg({m})", 3) + f" AS avg_{m}" for m in
                ["scale_score", "cost_discipline_score", "aggregator_dependence", "revenue_quality_score",
                 "total_net_profit"]) + ", "
    + _r("count(*) * 1e2 / (SELECT count(*) FROM scored)", 2) + " AS share_pct FROM scored GROUP BY gpi_band"
)

PORTFOLIO_CARDS_SQL = _FINAL + (
    "SELECT CAST(count(*) AS BIGINT) AS total_restaurants, " + _r("avg(gpi_score)", 3) + " AS avg_gpi_score, "
    + _r("quantile_cont(gpi_score, 0.5)", 2) + " AS median_gpi_score, "
    "CAST(count(*) FILTER (WHERE gpi_band = 'High Potential') AS BIGINT) AS high_potential_count, "
    + _r("count(*) FILTER (WHERE gpi_band = 'High Potential') * 1e2 / count(*)", 2) + " AS high_potential_share_pct, "
    + ", ".join(_r(f"avg({m})", 3) + f" AS avg_{m}" for m in
                ["total_revenue", "total_net_profit", "cost_discipline_score", "aggregator_dependence"])
    + " FROM final"
)

VALUE_DISTRIBUTION_SQL = _FINAL + (
    ", counts AS (" + " UNION ALL ".join(
        f"SELECT '{f}' AS field, CAST({f} AS VARCHAR) AS value, count(*) AS n FROM final GROUP BY {f}"
        for f in ("strategy_recommendation", "gpi_band", "cluster_label_name")) + ") "
    "SELECT field, value, CAST(n AS BIGINT) AS restaurant_count, "
    + _r("n * 1e2 / (SELECT count(*) FROM final)", 2) + " AS share_pct, "
    "CAST(row_number() OVER (PARTITION BY field ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank_in_field "
    "FROM counts"
)

DIMENSION_DRILLDOWN_SQL = _FINAL + (
    ", dims AS (" + " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, {d} AS value, * EXCLUDE ({d}) FROM final WHERE {d} IS NOT NULL"
        for d in ("subregion", "cuisinetype", "segment")) + "), "
    + _dominant("dims", ["dimension", "value"], "strategy_recommendation", "dr") + ", "
    + _dominant("dims", ["dimension", "value"], "cluster_label_name", "da") + ", "
    "agg AS (SELECT dimension, value, count(*) AS n, " + ", ".join(
        f"avg({m}) AS a_{m}" for m in ["gpi_score", "total_revenue", "total_net_profit", "cost_discipline_score",
                                       "aggregator_dependence"]) + " FROM dims GROUP BY ALL) "
    "SELECT dimension, value, CAST(n AS BIGINT) AS restaurant_count, "
    + _r("n * 1e2 / (SELECT count(*) FROM final)", 2) + " AS share_pct, "
    + ", ".join(_r(f"a_{m}", 3) + f" AS avg_{m}" for m in
                ["gpi_score", "total_revenue", "total_net_profit", "cost_discipline_score", "aggregator_dependence"])
    + ", coalesce(dr_v, 'N/A') AS dominant_recommendation, coalesce(da_v, 'N/A') AS dominant_cluster_archetype "
    "FROM agg LEFT JOIN dr USING (dimension, value) LEFT JOIN da USING (dimension, value)"
)

FACET_VALUES_SQL = _FINAL + (
    "SELECT DISTINCT facet, value FROM (" + " UNION ALL ".join(
        f"SELECT '{f}' AS facet, CAST({f} AS VARCHAR) AS value FROM final" for f in presets.FACETS)
    + f") WHERE value IS NOT NULL AND {_trim('value')} <> ''"
)

REVENUE_PROFIT_POINTS_SQL = _FINAL + (
    "SELECT restaurantid, cluster_label_name, total_revenue, total_net_profit, gpi_score, gpi_band, "
    "strategy_recommendation FROM final WHERE total_revenue IS NOT NULL AND total_net_profit IS NOT NULL"
)

CLUSTER_SIZES_SQL = _with(*_FEAT, _archetype_ctes(presets.DEFAULT_LABELLING)) + (
    "SELECT cluster_id, CAST(count(*) AS BIGINT) AS restaurant_count, "
    "count(*) * 1e2 / (SELECT count(*) FROM labelled) AS share_pct FROM labelled GROUP BY cluster_id"
)

ACTION_SUMMARY_SQL = _FINAL + (
    ", " + _dominant("final", ["strategy_recommendation"], "cluster_label_name", "dom") + " "
    "SELECT strategy_recommendation, CAST(count(*) AS BIGINT) AS restaurant_count, "
    + _r("count(*) * 1e2 / (SELECT count(*) FROM final)", 2) + " AS share_pct, "
    + ", ".join(_r(f"avg({m})", 3) + f" AS avg_{m}" for m in
                ["gpi_score", "cost_discipline_score", "aggregator_dependence", "expansion_headroom",
                 "revenue_quality_score"]) + ", "
    "CAST(count(*) FILTER (WHERE gpi_band = 'High Potential') AS BIGINT) AS high_potential_count, "
    "CAST(count(*) FILTER (WHERE gpi_band = 'Moderate Potential') AS BIGINT) AS moderate_potential_count, "
    "CAST(count(*) FILTER (WHERE gpi_band = 'Caution Zone') AS BIGINT) AS caution_zone_count, "
    "coalesce(first(dom_v), 'N/A') AS dominant_cluster_archetype "
    "FROM final LEFT JOIN dom USING (strategy_recommendation) GROUP BY strategy_recommendation"
)


RISK_COUNTERS_SQL = _FINAL + (
    ", v AS (SELECT view_id, NULLIF(lower(trim(search_text, " + _SPACES + ")), '') AS needle, subregion AS f_sub, "
    "cuisinetype AS f_cui, segment AS f_seg, gpi_band AS f_band FROM saved_views), "
    "m AS (SELECT CAST(v.view_id AS BIGINT) AS view_id, f.* FROM v JOIN final f ON "
    "(v.needle IS NULL OR coalesce(contains(lower(f.restaurantname), v.needle), false) "
    "OR contains(CAST(f.restaurantid AS VARCHAR), v.needle)) "
    "AND (v.f_sub IS NULL OR v.f_sub = 'All' OR coalesce(f.subregion = v.f_sub, false)) "
    "AND (v.f_cui IS NULL OR v.f_cui = 'All' OR coalesce(f.cuisinetype = v.f_cui, false)) "
    "AND (v.f_seg IS NULL OR v.f_seg = 'All' OR coalesce(f.segment = v.f_seg, false)) "
    "AND (v.f_band IS NULL OR v.f_band = 'All' OR coalesce(f.gpi_band = v.f_band, false))) "
    "SELECT CAST(s.view_id AS BIGINT) AS view_id, "
    "CAST(count(m.restaurantid) FILTER (WHERE m.gpi_band = 'High Potential') AS BIGINT) AS high_potential, "
    "CAST(count(m.restaurantid) FILTER (WHERE m.aggregator_dependence >= 0.75) AS BIGINT) AS high_dependence, "
    "CAST(count(m.restaurantid) FILTER (WHERE m.total_net_profit <= 0) AS BIGINT) AS no_profit "
    "FROM saved_views s LEFT JOIN m ON m.view_id = s.view_id GROUP BY s.view_id "
    "UNION ALL SELECT CAST(NULL AS BIGINT), "
    "CAST(count(*) FILTER (WHERE gpi_band = 'High Potential') AS BIGINT), "
    "CAST(count(*) FILTER (WHERE aggregator_dependence >= 0.75) AS BIGINT), "
    "CAST(count(*) FILTER (WHERE total_net_profit <= 0) AS BIGINT) FROM final"
)

SAVED_VIEW_CARDS_SQL = RISK_COUNTERS_SQL[:RISK_COUNTERS_SQL.index("SELECT CAST(s.view_id")] + (
    "SELECT CAST(s.view_id AS BIGINT) AS view_id, CAST(count(m.restaurantid) AS BIGINT) AS matched, "
    "CAST((SELECT count(*) FROM final) AS BIGINT) AS total, avg(m.gpi_score) AS avg_gpi_score, "
    "avg(m.total_revenue) AS avg_total_revenue, avg(m.total_net_profit) AS avg_total_net_profit, "
    "CAST(count(m.restaurantid) FILTER (WHERE m.gpi_band = 'High Potential') AS BIGINT) AS high_potential_count, "
    "CAST(count(m.restaurantid) FILTER (WHERE m.strategy_recommendation = 'Scale Aggressively') AS BIGINT) "
    "AS scale_aggressively_count FROM saved_views s LEFT JOIN m ON m.view_id = s.view_id GROUP BY s.view_id"
)

_LABEL_PAIRS = (
    "WITH l AS (SELECT labelling, restaurantid, min(cluster) AS cluster FROM outlet_cohorts GROUP BY ALL), "
    "c AS (SELECT a.labelling AS la, b.labelling AS lb, a.cluster AS ca, b.cluster AS cb, count(*) AS m "
    "FROM l a JOIN l b ON a.restaurantid = b.restaurantid AND a.labelling < b.labelling GROUP BY ALL), "
    "n AS (SELECT la, lb, sum(m) AS n FROM c GROUP BY ALL), "
    "ra AS (SELECT la, lb, ca, sum(m) AS r FROM c GROUP BY ALL), "
    "rb AS (SELECT la, lb, cb, sum(m) AS r FROM c GROUP BY ALL) "
)

ADJUSTED_RAND_INDEX_SQL = _LABEL_PAIRS + (
    ", t AS (SELECT la, lb, sum(m * (m - 1) / 2.0) AS t FROM c GROUP BY ALL), "
    "a AS (SELECT la, lb, sum(r * (r - 1) / 2.0) AS a FROM ra GROUP BY ALL), "
    "b AS (SELECT la, lb, sum(r * (r - 1) / 2.0) AS b FROM rb GROUP BY ALL), "
    "e AS (SELECT la, lb, t, a, b, n, a * b / (n * (n - 1) / 2.0) AS e FROM t JOIN a USING (la, lb) "
    "JOIN b USING (la, lb) JOIN n USING (la, lb)) "
    "SELECT la AS labelling_a, lb AS labelling_b, CAST(n AS BIGINT) AS n, "
    "CASE WHEN (a + b) / 2.0 - e = 0 THEN 1.0 ELSE (t - e) / ((a + b) / 2.0 - e) END AS ari FROM e"
)

NORMALIZED_MUTUAL_INFORMATION_SQL = _LABEL_PAIRS + (
    ", mi AS (SELECT la, lb, sum(c.m / n.n * ln(c.m * n.n / (ra.r * rb.r))) AS mi FROM c JOIN n USING (la, lb) "
    "JOIN ra USING (la, lb, ca) JOIN rb USING (la, lb, cb) GROUP BY ALL), "
    "ha AS (SELECT la, lb, -sum(r / n * ln(r / n)) AS h, count(*) AS k FROM ra JOIN n USING (la, lb) GROUP BY ALL), "
    "hb AS (SELECT la, lb, -sum(r / n * ln(r / n)) AS h, count(*) AS k FROM rb JOIN n USING (la, lb) GROUP BY ALL) "
    "SELECT la AS labelling_a, lb AS labelling_b, CAST(n AS BIGINT) AS n, "
    "CASE WHEN ha.k = 1 AND hb.k = 1 THEN 1.0 WHEN ha.k = 1 OR hb.k = 1 THEN 0.0 "
    "ELSE mi / ((ha.h + hb.h) / 2) END AS nmi FROM n JOIN mi USING (la, lb) JOIN ha USING (la, lb) "
    "JOIN hb USING (la, lb)"
)

STATEMENTS.update({
    "band_summary": BAND_SUMMARY_SQL,
    "portfolio_cards": PORTFOLIO_CARDS_SQL,
    "value_distribution": VALUE_DISTRIBUTION_SQL,
    "dimension_drilldown": DIMENSION_DRILLDOWN_SQL,
    "facet_values": FACET_VALUES_SQL,
    "revenue_profit_points": REVENUE_PROFIT_POINTS_SQL,
    "cluster_sizes": CLUSTER_SIZES_SQL,
    "action_summary": ACTION_SUMMARY_SQL,
    "risk_counters": RISK_COUNTERS_SQL,
    "saved_view_cards": SAVED_VIEW_CARDS_SQL,
    "adjusted_rand_index": ADJUSTED_RAND_INDEX_SQL,
    "normalized_mutual_information": NORMALIZED_MUTUAL_INFORMATION_SQL,
})
