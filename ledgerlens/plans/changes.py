"""What changed between forecasts, fiscal years and deliveries of a statement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import present
from ledgerlens.operators.integrate import attach_enforcement
from ledgerlens.operators.upsert import latest_per_key
from ledgerlens.plans import inputs
from ledgerlens.plans.sql import ENFORCEMENT_SQL
from ledgerlens.sources.schemas import STATEMENT_ITEMS, STATEMENT_KEY


def last_forecasts(estimates: DataFrame) -> DataFrame:
    """(oftic, fpedats, value): each analyst's last annual EPS forecast for a period that was
    announced by its end.  Ties go to the later arrival, then to the greater value."""
    usable = estimates.where(
        (F.col("measure") == "EPS") & F.col("fpi").isin("1", "2", "3") & (F.col("anndats") <= F.col("fpedats"))
        & F.col("analys").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value") & F.col("oftic").isNotNull())
    last = usable.groupBy("oftic", "fpedats", "analys").agg(F.max(F.struct("anndats", "received_at", "value")).alias("last"))
    return last.select("oftic", "fpedats", "last.value")


def year_end_eps_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported EPS beside what the analysts last expected before the fiscal year ended.

    Forecasts meet each reported figure of a firm and period once, and only counts and means
    are joined back to the statements."""
    rows = inputs.statements(spark, data_dir).where((F.col("datafmt") == "STD") & F.col("tic").isNotNull())
    rows = attach_enforcement(rows.select("gvkey", "datadate", "fyear", "loaded_at", "conm", "tic", "epsfi"), inputs.enforcement(spark, data_dir))
    reported = rows.select(F.col("tic").alias("oftic"), F.col("datadate").alias("fpedats"), present("epsfi").alias("eps")).distinct()
    met = reported.join(last_forecasts(inputs.estimates(spark, data_dir)), ["oftic", "fpedats"]).groupBy("oftic", "fpedats", "eps").agg(
        F.count("*").alias("analysts"), F.avg("value").alias("expected_eps"), F.count_if(F.col("value") <= F.col("eps")).alias("met"))
    same = (F.col("tic") == F.col("oftic")) & (F.col("datadate") == F.col("fpedats")) & present("epsfi").eqNullSafe(F.col("eps"))
    return rows.join(met, same, "left").select(
        "gvkey", "datadate", "fyear", "loaded_at", "label", "epsfi", F.coalesce("analysts", F.lit(0)).alias("analysts"), "expected_eps",
        F.when(present("epsfi").isNotNull(), F.coalesce("met", F.lit(0))).alias("analysts_met"))


YEAR_END_EPS_EXPECTATION_SQL = f"""
WITH f AS (
  SELECT oftic, fpedats, value, row_number() OVER (PARTITION BY oftic, fpedats, analys ORDER BY anndats DESC, received_at DESC, value DESC) AS rn
  FROM eps_estimates
  WHERE measure = 'EPS' AND fpi IN ('1', '2', '3') AND anndats <= fpedats AND analys IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
s AS (SELECT row_number() OVER () AS id, * FROM firm_statements WHERE datafmt = 'STD' AND tic IS NOT NULL)
SELECT any_value(s.gvkey) AS gvkey, any_value(s.datadate) AS datadate, any_value(s.fyear) AS fyear, any_value(s.loaded_at) AS loaded_at,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM ({ENFORCEMENT_SQL}) e WHERE e.compustat_name = any_value(s.conm) AND e.yeara = any_value(s.fyear))
                 THEN 1 ELSE 0 END AS DOUBLE) AS label,
       any_value(s.epsfi) AS epsfi, count(f.value) AS analysts, avg(f.value) AS expected_eps,
       CASE WHEN any_value(s.epsfi) IS NOT NULL AND NOT isnan(any_value(s.epsfi)) THEN count(*) FILTER (f.value <= s.epsfi) END AS analysts_met
FROM s LEFT JOIN f ON f.rn = 1 AND f.oftic = s.tic AND f.fpedats = s.datadate
GROUP BY s.id
"""


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator != 0, numerator / denominator)


def accrual_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accruals and year-on-year changes per firm and fiscal year, from the latest standard
    delivery of each.  'Before' is the fiscal year exactly one less, never an earlier one."""
    items = ["at", "ib", "oancf", "rect", "invt", "ppent", "che", "sale"]
    s = inputs.statements(spark, data_dir).where((F.col("datafmt") == "STD") & F.col("fyear").isNotNull())
    years = latest_per_key(s.select("gvkey", "fyear", "loaded_at", *items), ["gvkey", "fyear"], "loaded_at")
    years = years.select("gvkey", "fyear", *[present(c).alias(c) for c in items])
    window = Window.partitionBy("gvkey").orderBy("fyear").rangeBetween(-1, -1)
    before = lambda c: F.max(c).over(window)
    c = F.col
    changes = years.select(
        "*", ((c("at") + before("at")) / 2).alias("assets"), (c("rect") - before("rect")).alias("receivables"),
        (c("invt") - before("invt")).alias("inventory"))
    yearly = changes.withColumn("cash_sales", c("sale") - c("receivables")).withColumn("return", _ratio(c("ib"), c("assets")))
    return yearly.select(
        "gvkey", "fyear",
        _ratio(c("ib") - c("oancf"), c("assets")).alias("accruals"),
        _ratio(c("receivables"), c("assets")).alias("receivables_change"),
        _ratio(c("inventory"), c("assets")).alias("inventory_change"),
        _ratio(c("at") - c("ppent") - c("che"), c("at")).alias("soft_assets"),
        (_ratio(c("cash_sales"), before("cash_sales")) - 1).alias("cash_sales_growth"),
        (c("return") - before("return")).alias("return_change"))


ACCRUAL_CHANGE_FEATURES_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT gvkey, fyear, CASE WHEN NOT isnan("at") THEN "at" END AS a, CASE WHEN NOT isnan(ib) THEN ib END AS ib,
           CASE WHEN NOT isnan(oancf) THEN oancf END AS oancf, CASE WHEN NOT isnan(rect) THEN rect END AS rect,
           CASE WHEN NOT isnan(invt) THEN invt END AS invt, CASE WHEN NOT isnan(ppent) THEN ppent END AS ppent,
           CASE WHEN NOT isnan(che) THEN che END AS che, CASE WHEN NOT isnan(sale) THEN sale END AS sale,
           row_number() OVER (PARTITION BY gvkey, fyear ORDER BY loaded_at DESC) AS rn
    FROM firm_statements WHERE datafmt = 'STD' AND fyear IS NOT NULL) t WHERE rn = 1)
SELECT s.gvkey, s.fyear,
       (s.ib - s.oancf) / nullif((s.a + p.a) / 2, 0) AS accruals,
       (s.rect - p.rect) / nullif((s.a + p.a) / 2, 0) AS receivables_change,
       (s.invt - p.invt) / nullif((s.a + p.a) / 2, 0) AS inventory_change,
       (s.a - s.ppent - s.che) / nullif(s.a, 0) AS soft_assets,
       (s.sale - (s.rect - p.rect)) / nullif(p.sale - (p.rect - q.rect), 0) - 1 AS cash_sales_growth,
       s.ib / nullif((s.a + p.a) / 2, 0) - p.ib / nullif((p.a + q.a) / 2, 0) AS return_change
FROM s LEFT JOIN s p ON p.gvkey = s.gvkey AND p.fyear = s.fyear - 1
       LEFT JOIN s q ON q.gvkey = s.gvkey AND q.fyear = s.fyear - 2
"""


def restatement_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item by item, how the current delivery of a statement differs from the first one.

    The first and the last row of a statement are found in one aggregate, so that each is
    taken whole and deliveries of a statement collapse before the shuffle."""
    s = inputs.statements(spark, data_dir)
    row = F.struct(*[present(c).alias(c) for c in STATEMENT_ITEMS], "loaded_at")
    ends = s.groupBy(*STATEMENT_KEY).agg(F.min_by(row, "loaded_at").alias("first"), F.max_by(row, "loaded_at").alias("current"))
    items = F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(f"first.`{c}`").alias("first_value"), F.col(f"current.`{c}`").alias("current_value"))
        for c in STATEMENT_ITEMS])
    changed = F.filter(items, lambda i: ~i["first_value"].eqNullSafe(i["current_value"]))
    # A statement delivered once has no changes and needs no comparison.
    again = ends.where(F.col("first.loaded_at") < F.col("current.loaded_at"))
    return again.select(
        *STATEMENT_KEY, F.explode(changed).alias("i"), F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("current.loaded_at").alias("current_loaded_at"),
    ).select(*STATEMENT_KEY, "i.*", "first_loaded_at", "current_loaded_at")


def _revisions_sql() -> str:
    key, items = ", ".join(STATEMENT_KEY), ", ".join(f'\'{c}\': CASE WHEN NOT isnan("{c}") THEN "{c}" END' for c in STATEMENT_ITEMS)
    return f"""
WITH s AS (
  SELECT {key}, loaded_at, unnest(map_entries(MAP {{{items}}})) AS i,
         row_number() OVER (PARTITION BY {key} ORDER BY loaded_at) AS up,
         row_number() OVER (PARTITION BY {key} ORDER BY loaded_at DESC) AS down
  FROM firm_statements)
SELECT {", ".join(f"a.{k}" for k in STATEMENT_KEY)}, a.i.key AS item, a.i.value AS first_value, b.i.value AS current_value,
       a.loaded_at AS first_loaded_at, b.loaded_at AS current_loaded_at
FROM s a JOIN s b ON a.up = 1 AND b.down = 1 AND a.i.key = b.i.key AND {" AND ".join(f"a.{k} = b.{k}" for k in STATEMENT_KEY)}
WHERE a.i.value IS DISTINCT FROM b.i.value
"""


RESTATEMENT_REVISIONS_SQL = _revisions_sql()
