"""Integration: the enforcement table, the analyst consensus and the labelled panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import period_year
from ledgerlens.functions.labels import label_from_match

# The sub-header row the name-map sheet carries above its data.
NAME_MAP_SUBHEADER = ("AAER DATABASE IDENTIFIER", "COMPUSTAT IDENTIFIER")



def clean_name_links(links: DataFrame) -> DataFrame:
    """Usable rows of the name-map sheet: no NULL name on either side, no sub-header row,
    one copy of each pair."""
    return links.where(
        F.col("aaer_name").isNotNull()
        & F.col("compustat_name").isNotNull()
        & (F.col("aaer_name") != F.lit(NAME_MAP_SUBHEADER[0]))
    ).distinct()


def map_company_names(cases: DataFrame, links: DataFrame) -> DataFrame:
    """Translate regulator names into statement names.  A case row pairs with every map
    row of exactly its name; a case without one is kept once with a NULL name."""
    m = clean_name_links(links).select(F.col("aaer_name").alias("_map_name"), "compustat_name")
    return cases.join(m, cases["coname"] == m["_map_name"], "left").drop("_map_name")


def attach_case_details(cases: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join on ``case_id``: cases without a detail row are dropped."""
    return cases.join(details, "case_id", "inner")


def merge_enforcement(cases: DataFrame, links: DataFrame, reasons: DataFrame) -> DataFrame:
    """One enforcement table from the case sheet, the name map and the detail sheet.

    Each sheet loses its exact repeats first; with distinct inputs the joined rows are
    distinct too, so the result is the set of distinct merged rows without a final
    shuffle of the wide merged table.
    """
    named = map_company_names(cases.distinct(), links)
    merged = attach_case_details(named, reasons.distinct())
    # The statement name follows the regulator's name; then the rest of the case, then details.
    case_cols = list(cases.columns)
    at = case_cols.index("coname") + 1 if "coname" in case_cols else len(case_cols)
    detail_cols = [c for c in reasons.columns if c != "case_id"]
    return merged.select(*case_cols[:at], "compustat_name", *case_cols[at:], *detail_cols)


def enforcement_keys(enforcement: DataFrame) -> DataFrame:
    """Distinct (statement name, misstated year) pairs; NULLs removed since they never match."""
    return (
        enforcement.select(F.col("compustat_name").alias("_enf_name"), F.col("yeara").alias("_enf_year"))
        .where(F.col("_enf_name").isNotNull() & F.col("_enf_year").isNotNull())
        .distinct()
    )


def analyst_consensus(estimates: DataFrame, measure: str = "EPS") -> DataFrame:
    """Mean estimate per exchange ticker and forecast period-end year.

    ``fiscal_year`` is the first four characters of ``fpedats``; no calendar shift.
    Partial aggregation before the shuffle means a ticker holding a large share of the
    feed costs one row per map task.
    """
    return (
        estimates.where(F.col("measure") == F.lit(measure))
        .select("oftic", period_year("fpedats").alias("fiscal_year"), "value")
        .groupBy("oftic", "fiscal_year")
        .agg(F.avg("value").alias("eps_avg_ibes"), F.count("value").alias("estimates"))
    )


def attach_enforcement(statements: DataFrame, enforcement: DataFrame, label: str = "label") -> DataFrame:
    """Left join on exact company name and fiscal year; ``label`` is 1.0 on a match.

    The keys are made distinct first, so several enforcement rows for one firm-year
    still give one statement row."""
    keys = enforcement_keys(enforcement)
    cond = (statements["conm"] == keys["_enf_name"]) & (statements["fyear"] == keys["_enf_year"])
    return (
        statements.join(keys, cond, "left")
        .withColumn(label, label_from_match("_enf_year"))
        .drop("_enf_name", "_enf_year")
    )


def attach_consensus(statements: DataFrame, consensus: DataFrame) -> DataFrame:
    """Left join of the consensus on ticker and fiscal year; adds ``eps_avg_ibes``.

    The consensus has one row per key, so the join never multiplies statements.  Rows
    without a ticker can never match; each gets a key of its own instead of piling into
    the single partition NULL keys hash to.  The join itself is left to adaptive
    execution: broadcast when the aggregated side proves small at run time, a sort-merge
    join with skew splitting otherwise."""
    c = consensus.select(
        F.col("oftic").alias("_c_tic"), F.col("fiscal_year").alias("_c_year"), "eps_avg_ibes"
    )
    own = F.concat(F.lit("\x00"), F.xxhash64(*statements.columns[:2]).cast("string"))
    keyed = statements.withColumn("_tic", F.coalesce("tic", own))
    cond = (keyed["_tic"] == c["_c_tic"]) & (keyed["fyear"] == c["_c_year"])
    return keyed.join(c, cond, "left").drop("_tic", "_c_tic", "_c_year")


def build_panel(statements: DataFrame, enforcement: DataFrame, estimates: DataFrame) -> DataFrame:
    """The labelled firm-year panel: every statement row and column, plus
    ``eps_avg_ibes`` and ``label``.  The row count equals the statement row count."""
    cols = statements.columns
    labelled = attach_enforcement(statements, enforcement)
    with_eps = attach_consensus(labelled, analyst_consensus(estimates))
    return with_eps.select(*[F.col(f"`{c}`") for c in cols], "eps_avg_ibes", "label")


def match_case_history(enforcement: DataFrame, statements: DataFrame) -> DataFrame:
    """Every enforcement row against every statement of the same name, in any year.

    An enforcement row without a statement appears once with NULL statement columns;
    ``same_year`` tells which pairs concern the misstated year."""
    s = statements.select(F.col("conm").alias("_s_name"), "gvkey", "fyear", "datafmt")
    joined = enforcement.join(s, enforcement["compustat_name"] == s["_s_name"], "left")
    return joined.select(
        "case_id",
        "yeara",
        "compustat_name",
        "gvkey",
        "fyear",
        "datafmt",
        (F.col("fyear") == F.col("yeara")).alias("same_year"),
    )
