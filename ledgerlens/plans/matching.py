"""Finding which company a name, a filer id or a feed code belongs to, and checking the
matches that the labelled panel relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.joins import keys_at_fault
from ledgerlens.operators.similar_names import similar_names
from ledgerlens.plans import inputs
from ledgerlens.plans.sql import ENFORCEMENT_SQL
from ledgerlens.session import run_folder
from ledgerlens.sources.readers import read_parquet
from ledgerlens.sources.writers import write_parquet


def company_name_map_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose for each company name of the regulator the statement name that shares most of
    its words (at least 70 percent), in place of a map made by hand; written as a table."""
    found = similar_names(
        inputs.cases(spark, data_dir).select(F.col("coname").alias("name")),
        inputs.statements(spark, data_dir).select(F.col("conm").alias("name")),
    )
    path = f"{run_folder(spark, 'name_map')}/map"
    write_parquet(found.select(
        F.col("name").alias("coname"), F.col("match").alias("compustat_name"), "similarity", "candidates"), path)
    return read_parquet(spark, path)


COMPANY_NAME_MAP_BUILD_SQL = """
WITH names AS (
  SELECT DISTINCT 'a' AS side, coname AS name FROM aaer_cases WHERE coname IS NOT NULL
  UNION ALL SELECT DISTINCT 'b', conm FROM firm_statements),
sets AS (SELECT side, name, list_distinct(list_transform(regexp_extract_all(name, '[\\p{L}\\p{Nd}]+'), lambda x: upper(x))) AS words FROM names),
pairs AS (
  SELECT a.name AS coname, b.name AS conm, len(list_intersect(a.words, b.words)) AS n,
         len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)) AS m
  FROM sets a JOIN sets b ON a.side = 'a' AND b.side = 'b'),
ranked AS (
  SELECT *, n / m AS similarity, count(*) OVER (PARTITION BY coname) AS candidates,
         row_number() OVER (PARTITION BY coname ORDER BY n / m DESC, conm) AS rn
  FROM pairs WHERE m > 0 AND 10 * n >= 7 * m)
SELECT s.name AS coname, r.conm AS compustat_name, r.similarity, coalesce(r.candidates, 0) AS candidates
FROM sets s LEFT JOIN ranked r ON r.coname = s.name AND r.rn = 1 WHERE s.side = 'a'
"""


def forecast_firm_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firm behind each code of the analyst feed: the one that most of its estimates point
    to by exchange ticker or by the first eight characters of the security number; written as
    a table.  Estimates are counted per code combination before they meet the statements."""
    codes = inputs.estimates(spark, data_dir).groupBy("ticker", "oftic", "cusip").agg(F.count("*").alias("n"))
    firms = inputs.statements(spark, data_dir).select("gvkey", "tic", F.substring("cusip", 1, 8).alias("cusip8"))
    by_ticker = firms.where("gvkey is not null and tic is not null").select("gvkey", F.col("tic").alias("oftic")).distinct()
    by_cusip = firms.where("gvkey is not null and cusip8 is not null").select("gvkey", F.col("cusip8").alias("cusip")).distinct()
    hits = codes.join(by_ticker, "oftic").select("ticker", "oftic", "cusip", "n", "gvkey", F.lit(True).alias("t"), F.lit(False).alias("c")).unionByName(
        codes.join(by_cusip, "cusip").select("ticker", "oftic", "cusip", "n", "gvkey", F.lit(False).alias("t"), F.lit(True).alias("c")))
    once = hits.groupBy("ticker", "oftic", "cusip", "gvkey", "n").agg(F.bool_or("t").alias("t"), F.bool_or("c").alias("c"))
    votes = once.groupBy("ticker", "gvkey").agg(
        F.sum("n").alias("linked_rows"), F.sum(F.when(F.col("t"), F.col("n")).otherwise(0)).alias("ticker_rows"),
        F.sum(F.when(F.col("c"), F.col("n")).otherwise(0)).alias("cusip_rows"))
    best = votes.groupBy("ticker").agg(
        F.count("*").alias("candidates"),
        F.min(F.struct((-F.col("linked_rows")).alias("order"), "gvkey", "linked_rows", "ticker_rows", "cusip_rows")).alias("best"))
    totals = codes.groupBy("ticker").agg(F.sum("n").alias("estimates"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    path = f"{run_folder(spark, 'firm_links')}/links"
    write_parquet(totals.join(best, "ticker", "left").select(
        "ticker", "estimates", "best.gvkey", *[zero(f"best.{c}").alias(c) for c in ("linked_rows", "ticker_rows", "cusip_rows")],
        zero("candidates").alias("candidates")), path)
    return read_parquet(spark, path)


FORECAST_FIRM_LINKS_SQL = """
WITH e AS (SELECT row_number() OVER () AS id, ticker, oftic, cusip FROM eps_estimates),
t AS (SELECT DISTINCT gvkey, tic FROM firm_statements),
c AS (SELECT DISTINCT gvkey, substr(cusip, 1, 8) AS cusip FROM firm_statements),
hits AS (
  SELECT id, ticker, gvkey, max(t) AS t, max(c) AS c FROM (
    SELECT id, ticker, gvkey, 1 AS t, 0 AS c FROM e JOIN t ON e.oftic = t.tic
    UNION ALL SELECT id, ticker, gvkey, 0, 1 FROM e JOIN c ON e.cusip = c.cusip) h
  GROUP BY 1, 2, 3),
votes AS (
  SELECT ticker, gvkey, count(*) AS linked_rows, CAST(sum(t) AS BIGINT) AS ticker_rows, CAST(sum(c) AS BIGINT) AS cusip_rows,
         count(*) OVER (PARTITION BY ticker) AS candidates,
         row_number() OVER (PARTITION BY ticker ORDER BY count(*) DESC, gvkey) AS rn
  FROM hits GROUP BY 1, 2)
SELECT e.ticker, e.estimates, v.gvkey, coalesce(linked_rows, 0) AS linked_rows, coalesce(ticker_rows, 0) AS ticker_rows,
       coalesce(cusip_rows, 0) AS cusip_rows, coalesce(candidates, 0) AS candidates
FROM (SELECT ticker, count(*) AS estimates FROM eps_estimates GROUP BY 1) e LEFT JOIN votes v ON v.ticker = e.ticker AND v.rn = 1
"""


def misstatement_label_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firm-years tied to enforcement cases by company name or by filer id.  Those that only the
    filer id finds, and those whose filer ids contradict the name, are written for review."""
    firms = inputs.statements(spark, data_dir).select("gvkey", "fyear", "conm", "cik").distinct()
    named = inputs.enforcement(spark, data_dir).select(
        F.col("compustat_name").alias("conm"), F.col("yeara").alias("fyear"), "case_id", F.col("cik").alias("_cik")).distinct()
    filed = inputs.cases(spark, data_dir).select("cik", F.col("yeara").alias("fyear"), "case_id").distinct()
    differ = F.coalesce(F.col("cik") != F.col("_cik"), F.lit(False))
    matches = firms.join(named, ["conm", "fyear"]).select("gvkey", "fyear", "case_id", F.lit(True).alias("named"), differ.alias("differ")).unionByName(
        firms.join(filed, ["cik", "fyear"]).select("gvkey", "fyear", "case_id", F.lit(False).alias("named"), F.lit(None).cast("boolean").alias("differ")))
    found = matches.groupBy("gvkey", "fyear").agg(
        F.bool_or("named").alias("by_name"), F.bool_or(~F.col("named")).alias("by_cik"),
        F.countDistinct("case_id").alias("cases"), F.bool_and("differ").alias("_differ"))
    out = run_folder(spark, "label_evidence")
    write_parquet(found.select(
        "gvkey", "fyear", "by_name", "by_cik", "cases",
        (F.col("by_name") & ~F.col("by_cik") & F.coalesce("_differ", F.lit(False))).alias("conflict")), f"{out}/evidence")
    evidence = read_parquet(spark, f"{out}/evidence")
    write_parquet(evidence.where("conflict or not by_name"), f"{out}/review")
    return evidence


MISSTATEMENT_LABEL_EVIDENCE_SQL = f"""
WITH m AS (
  SELECT s.gvkey, s.fyear, e.case_id, true AS named, coalesce(s.cik <> e.cik, false) AS differ
  FROM firm_statements s JOIN ({ENFORCEMENT_SQL}) e ON e.compustat_name = s.conm AND e.yeara = s.fyear
  UNION ALL
  SELECT s.gvkey, s.fyear, c.case_id, false, NULL FROM firm_statements s JOIN aaer_cases c ON c.cik = s.cik AND c.yeara = s.fyear)
SELECT gvkey, fyear, bool_or(named) AS by_name, bool_or(NOT named) AS by_cik, count(DISTINCT case_id) AS cases,
       bool_or(named) AND NOT bool_or(NOT named) AND coalesce(bool_and(differ), false) AS conflict
FROM m GROUP BY 1, 2
"""


def statement_join_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys that would multiply statements in the panel's joins if their right sides kept
    repeated keys, with the rows they would add; the totals per join are written."""
    s = inputs.statements(spark, data_dir)
    eps = inputs.estimates(spark, data_dir).where(F.col("measure") == "EPS")
    year = F.col("fyear").cast("string")
    faults = keys_at_fault(
        s, inputs.enforcement(spark, data_dir), {"entity": "conm", "fyear": year}, {"entity": "compustat_name", "fyear": F.col("yeara").cast("string")}
    ).withColumn("join_name", F.lit("enforcement")).unionByName(keys_at_fault(
        s, eps, {"entity": "tic", "fyear": year}, {"entity": "oftic", "fyear": F.substring(F.col("fpedats").cast("string"), 1, 4)}
    ).withColumn("join_name", F.lit("consensus")))
    out = run_folder(spark, "join_checks")
    write_parquet(faults.select(
        "join_name", "entity", F.col("fyear").cast("int"), F.col("left_rows").alias("statement_rows"), "right_rows", "added_rows"), f"{out}/keys")
    found = read_parquet(spark, f"{out}/keys")
    joins = spark.createDataFrame([("enforcement",), ("consensus",)], "join_name string")
    totals = joins.join(found, "join_name", "left").groupBy("join_name").agg(F.coalesce(F.sum("added_rows"), F.lit(0)).alias("added_rows"))
    write_parquet(totals, f"{out}/totals")
    return found


STATEMENT_JOIN_CHECKS_SQL = f"""
WITH r AS (
  SELECT 'enforcement' AS join_name, compustat_name AS entity, CAST(yeara AS VARCHAR) AS y FROM ({ENFORCEMENT_SQL}) e
  UNION ALL SELECT 'consensus', oftic, substr(CAST(fpedats AS VARCHAR), 1, 4) FROM eps_estimates WHERE measure = 'EPS'),
l AS (
  SELECT 'enforcement' AS join_name, conm AS entity, fyear FROM firm_statements
  UNION ALL SELECT 'consensus', tic, fyear FROM firm_statements)
SELECT l.join_name, l.entity, l.fyear, l.n AS statement_rows, r.n AS right_rows, l.n * (r.n - 1) AS added_rows
FROM (SELECT join_name, entity, fyear, count(*) AS n FROM l GROUP BY ALL) l
JOIN (SELECT join_name, entity, y, count(*) AS n FROM r GROUP BY ALL) r
  ON r.join_name = l.join_name AND r.entity = l.entity AND r.y = CAST(l.fyear AS VARCHAR)
WHERE r.n > 1
"""
