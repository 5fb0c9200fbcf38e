"""Column roles, weights, labels and rule constants of the outlet portfolio.

Everything that is specific to restaurant outlets lives here, so that the
operators themselves only take column names and parameters.
"""

from __future__ import annotations

KEY = "restaurantid"
NAME = "restaurantname"

# Category columns of the entity table, in input order.
CATEGORIES = ["cuisinetype", "segment", "subregion"]
TEXT_COLUMNS = [NAME] + CATEGORIES

# The 25 measures, in the column order of the feed.
MEASURES = [
    "growthfactor", "aov", "monthlyorders", "instoreorders", "ubereatsorders",
    "doordashorders", "selfdeliveryorders", "instorerevenue", "ubereatsrevenue",
    "doordashrevenue", "selfdeliveryrevenue", "cogsrate", "opexrate",
    "commissionrate", "deliveryradiuskm", "deliverycostperorder",
    "sd_deliverytotalcost", "instorenetprofit", "ubereatsnetprofit",
    "doordashnetprofit", "selfdeliverynetprofit", "instoreshare", "ue_share",
    "dd_share", "sd_share",
]

# Measures that are whole order counts (parsed as long).
COUNT_MEASURES = [
    "monthlyorders", "instoreorders", "ubereatsorders", "doordashorders",
    "selfdeliveryorders",
]

# The first 30 feed columns, by position 1..30.
FEED_COLUMNS = [KEY] + TEXT_COLUMNS + MEASURES

# Rate columns whose range tells a fraction feed from a percent feed.
RATE_COLUMNS = [
    "cogsrate", "opexrate", "commissionrate", "instoreshare", "ue_share",
    "dd_share", "sd_share",
]

# Tokens that mean "no value" in measure text (compared case-insensitively).
MISSING_TOKENS = ["", "na", "n/a", "nan", "null", "none", "-", "?"]

# Candidates for the log(1 + x) step of the feature matrix.
LOG_CANDIDATES = [
    "instorerevenue", "ubereatsrevenue", "doordashrevenue", "selfdeliveryrevenue",
    "instoreorders", "ubereatsorders", "doordashorders", "selfdeliveryorders",
    "monthlyorders", "deliverycostperorder", "sd_deliverytotalcost",
]
SKEW_LIMIT = 1.0

# The nine operating KPIs, in the column order of the featured table.
KPIS = [
    "scale_score", "cost_discipline_score", "aggregator_dependence",
    "expansion_headroom", "revenue_quality_score", "total_revenue",
    "total_net_profit", "delivery_revenue_mix", "instore_reliance",
]
# The KPIs used for profiling rules (all but total revenue).
MAJOR_KPIS = [k for k in KPIS if k != "total_revenue"]

# The 19 profile metrics: the KPIs, then these raw measures.
PROFILE_METRICS = KPIS + [
    "growthfactor", "monthlyorders", "aov", "cogsrate", "opexrate",
    "deliveryradiuskm", "deliverycostperorder", "sd_share", "ue_share", "dd_share",
]

# Growth Potential Index components: (output column, KPI, transform, weight).
# Transforms: "minmax", "minmax_inverted" and "balanced" (peaks at the 60th percentile).
GPI_COMPONENTS = [
    ("gpi_scale_norm", "scale_score", "minmax", 0.25),
    ("gpi_cost_discipline_norm", "cost_discipline_score", "minmax", 0.20),
    ("gpi_aggregator_penalty_norm", "aggregator_dependence", "minmax_inverted", 0.15),
    ("gpi_expansion_headroom_norm", "expansion_headroom", "balanced", 0.10),
    ("gpi_revenue_quality_norm", "revenue_quality_score", "minmax", 0.20),
    ("gpi_delivery_revenue_mix_norm", "delivery_revenue_mix", "minmax", 0.05),
    ("gpi_instore_reliance_norm", "instore_reliance", "minmax", 0.05),
]
GPI_LOWER_Q, GPI_TARGET_Q, GPI_UPPER_Q = 0.05, 0.60, 0.95

# Growth bands, highest first, with their lower score bounds.
BAND_HIGH = "High Potential"
BAND_MODERATE = "Moderate Potential"
BAND_CAUTION = "Caution Zone"
BANDS = [BAND_HIGH, BAND_MODERATE, BAND_CAUTION]
BAND_HIGH_FROM = 70.0
BAND_MODERATE_FROM = 45.0

# Percentile thresholds of the action rules: (name, KPI, percentile).
ACTION_THRESHOLDS = [
    ("cost_p35", "cost_discipline_score", 0.35),
    ("cost_p65", "cost_discipline_score", 0.65),
    ("quality_p35", "revenue_quality_score", 0.35),
    ("quality_p65", "revenue_quality_score", 0.65),
    ("agg_p70", "aggregator_dependence", 0.70),
    ("agg_p85", "aggregator_dependence", 0.85),
    ("mix_p70", "delivery_revenue_mix", 0.70),
    ("instore_p30", "instore_reliance", 0.30),
    ("headroom_p70", "expansion_headroom", 0.70),
]

# Strategy actions, in report order.
ACTION_SCALE = "Scale Aggressively"
ACTION_EXPAND = "Expand Carefully"
ACTION_REBALANCE = "Rebalance Channels"
ACTION_OPTIMIZE = "Optimize"
ACTION_STABILIZE = "Stabilize Operations"
ACTIONS = [ACTION_SCALE, ACTION_EXPAND, ACTION_REBALANCE, ACTION_OPTIMIZE, ACTION_STABILIZE]

# One line of guidance per action (our own wording).
ACTION_GUIDANCE = {
    ACTION_SCALE: "Invest in growth: add capacity and marketing while margins and channel mix stay healthy.",
    ACTION_EXPAND: "Grow step by step, watching cost and aggregator exposure at each stage.",
    ACTION_REBALANCE: "Shift volume from commission channels toward direct and in-store orders.",
    ACTION_OPTIMIZE: "Tighten costs and pricing to lift margin before adding volume.",
    ACTION_STABILIZE: "Fix cost structure and profitability before any expansion.",
}

# Cluster archetypes, in rule order.
ARCH_HIGH_GROWTH_HIGH_RISK = "High-Growth / High-Risk"
ARCH_OVEREXTENDED = "Overextended, Low Return"
ARCH_AGGREGATOR_DEPENDENT = "Aggregator-Dependent Low Margin"
ARCH_SELF_DELIVERY_LEADERS = "Scalable Self-Delivery Leaders"
ARCH_STABLE_LOCAL = "Stable Local Performers"
ARCH_PROFIT_LEADERS = "Scalable Profit Leaders"
ARCH_LEAN_NICHE = "Lean Niche Operators"
ARCH_MIXED = "Mixed Transition Operators"
ARCHETYPES = [
    ARCH_HIGH_GROWTH_HIGH_RISK, ARCH_OVEREXTENDED, ARCH_AGGREGATOR_DEPENDENT,
    ARCH_SELF_DELIVERY_LEADERS, ARCH_STABLE_LOCAL, ARCH_PROFIT_LEADERS,
    ARCH_LEAN_NICHE, ARCH_MIXED,
]

# One description per archetype (our own wording).
ARCHETYPE_DESCRIPTIONS = {
    ARCH_HIGH_GROWTH_HIGH_RISK: "Large and growing, but thin on cost control, profit or revenue quality.",
    ARCH_OVEREXTENDED: "Wide delivery reach for its order volume, with weak profit.",
    ARCH_AGGREGATOR_DEPENDENT: "Leans on third-party apps for delivery revenue at a low margin.",
    ARCH_SELF_DELIVERY_LEADERS: "Profitable, efficient and growing with a strong own-delivery business.",
    ARCH_STABLE_LOCAL: "In-store focused with little aggregator exposure and steady profit.",
    ARCH_PROFIT_LEADERS: "High profit, good cost discipline and solid scale.",
    ARCH_LEAN_NICHE: "Small but profitable operators.",
    ARCH_MIXED: "No dominant pattern; outlets in transition between profiles.",
}

# What each profiled metric measures, for readers of a cluster profile.
METRIC_LABELS = {
    "scale_score": "Order volume weighted by growth",
    "cost_discipline_score": "Revenue left after goods and running costs",
    "aggregator_dependence": "Part of orders through outside platforms",
    "expansion_headroom": "Kilometres of delivery radius per order",
    "revenue_quality_score": "Basket size times profit, standardised",
    "total_revenue": "Monthly revenue, all channels",
    "total_net_profit": "Monthly net profit, all channels",
    "delivery_revenue_mix": "Part of revenue from deliveries",
    "instore_reliance": "Part of orders on the premises",
    "growthfactor": "Expected growth multiple",
    "monthlyorders": "Orders in a month",
    "aov": "Spend per order",
    "cogsrate": "Goods cost as part of revenue",
    "opexrate": "Running cost as part of revenue",
    "deliveryradiuskm": "How far the outlet delivers, in km",
    "deliverycostperorder": "Cost to deliver one order",
    "sd_share": "Part of orders by own couriers",
    "ue_share": "Part of orders through the first platform",
    "dd_share": "Part of orders through the second platform",
}

# Principal component themes, in tie-break order, with their name keywords.
PCA_THEMES = [
    ("cost_pressure", "Cost pressure",
     ["cogsrate", "opexrate", "commissionrate", "deliverycost", "sd_deliverytotalcost"]),
    ("channel_leverage", "Channel leverage",
     ["instoreshare", "ue_share", "dd_share", "sd_share", "ubereats", "doordash", "selfdelivery"]),
    ("growth_momentum", "Growth momentum",
     ["growthfactor", "monthlyorders", "orders", "revenue", "netprofit", "aov"]),
    ("scalability", "Scalability",
     ["deliveryradiuskm", "selfdelivery", "instore", "monthlyorders"]),
]
PCA_THEME_NONE = "Mixed latent signal"

# Stored labellings used by default for each role.
DEFAULT_LABELLING = "kmeans_k3_s42"
KMEANS_LABELLING = "kmeans_k3_s42"
WARD_LABELLING = "ward_k3"
DENSITY_LABELLING = "density_eps3_2"

# Clustering run parameters.
KMEANS_STARTS = 20
K_RANGE = list(range(2, 9))
STABILITY_SEEDS = [42, 7, 11, 19, 23, 29, 37, 53, 71, 89]
SUBSAMPLE_FRACTION = 0.8
SUBSAMPLE_RUNS = 20
SUBSAMPLE_SEED_BASE = 1042
DBSCAN_EPS = 3.2
DBSCAN_MIN_POINTS = 10
EMBED_NEIGHBORS = 15
EMBED_MIN_DIST = 0.1
PCA_COMPONENTS = 10

# Stability verdicts: (minimum of both mean ARI and mean NMI, verdict), best first.
STABILITY_VERDICTS = [
    (0.90, "Highly robust"),
    (0.75, "Robust"),
    (0.60, "Moderately stable"),
]
STABILITY_VERDICT_LOW = "Low stability"

# The six dashboard facets.
FACETS = ["subregion", "cuisinetype", "segment", "cluster_label_name", "gpi_band",
          "strategy_recommendation"]
