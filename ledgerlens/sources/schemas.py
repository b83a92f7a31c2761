"""Declared schemas of the input tables.

Inputs are read with these schemas, never by type inference: a file whose column types
drift fails at the scan instead of silently changing a join key or a label.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Identifying and descriptive columns of a statement row, in extract order
# (name, Spark SQL type).  The accounting items follow ``sic``...``costat``.
STATEMENT_HEAD = [
    ("gvkey", "bigint"), ("datadate", "int"), ("fyear", "int"), ("indfmt", "string"),
    ("consol", "string"), ("popsrc", "string"), ("datafmt", "string"), ("tic", "string"),
    ("cusip", "string"), ("conm", "string"), ("curcd", "string"), ("fyr", "int"),
    ("cik", "bigint"), ("sic", "int"), ("fic", "string"), ("ipodate", "int"), ("costat", "string"),
]

# Accounting items of the fundamentals extract, all doubles, in extract order: the 62
# dense items (``at`` to ``cshi``) followed by the 73 sparse ones (``aco`` to ``xstf``).
STATEMENT_ITEMS = (
    "at sale revt cogs xsga dp oiadp oibdp ebit ebitda xint spi pi txt ni ib rect invt che act "
    "ppent ppegt intan gdwl lct ap dltt lt ceq seq teq re oancf capx dv dvc xrd emp epspi epsfi "
    "opeps prcc_f prch_f mkvalt wcap recch invch rea reajo acchg acq gp xad txdb mib fincf ivncf "
    "sppe xido dvpsp_f bkvlps cshi "
    "aco acominc acqcshi acqgdwl acqintan acqlntal amgw aqc arc au auop cdvc cga chech ci cimii "
    "cld2 cld3 cld4 cld5 clt dcom dcpstk dcvt depc dm drc drlt dvpa esopct exre fatb fate fatl "
    "fca gdwlam gla hedgegl icapt intc invrm invwip itcb lifr mii nopio np pll prstkc pstkc rca "
    "rdip rvti scstkc siv spce sppiv sstk stkco tlcf tstkc txc txdba txpd txr wda xacc xagt xcom "
    "xopr xpp xrent xstf"
).split()

# The natural key of a statement; ``loaded_at`` orders its deliveries.
STATEMENT_KEY = ["gvkey", "datadate", "indfmt", "datafmt", "consol", "popsrc"]


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
    "timestamp": T.TimestampType(), "date": T.DateType(), "array<float>": T.ArrayType(T.FloatType()),
}


def _ddl(pairs: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in pairs])


FIRM_STATEMENTS = _ddl(
    STATEMENT_HEAD + [(n, "double") for n in STATEMENT_ITEMS] + [("loaded_at", "timestamp")]
)

EPS_ESTIMATES = _ddl([
    ("ticker", "string"), ("oftic", "string"), ("cusip", "string"), ("cname", "string"),
    ("estimator", "bigint"), ("analys", "bigint"), ("pdf", "string"), ("fpi", "string"),
    ("measure", "string"), ("value", "double"), ("fpedats", "int"), ("revdats", "int"),
    ("anndats", "int"), ("actdats", "int"), ("curr", "string"), ("usfirm", "int"),
    ("received_at", "timestamp"),
])

AAER_CASES = _ddl([
    ("case_id", "bigint"), ("aaer_no", "bigint"), ("coname", "string"), ("yeara", "int"),
    ("fyr", "int"), ("release_date", "date"), ("cik", "bigint"),
])

# Account flags of a case (1.0 when the account was misstated) and the other reasons.
REASON_FLAGS = ["rev", "rec", "cogs", "inv", "res", "debt", "mkt_sec", "inc_exp_se", "asset", "pay", "liab"]
REASON_INDICATORS = ["audit", "bribes", "disclosure", "nodates", "other"]

AAER_REASONS = _ddl(
    [("case_id", "bigint")]
    + [(n, "double") for n in REASON_FLAGS]
    + [(n, "int") for n in REASON_INDICATORS]
    + [("figure", "double"), ("explanation", "string")]
)

# The merged enforcement table: the cases with their statement names, and their details.
ENFORCEMENT = T.StructType([
    *AAER_CASES.fields[:3], T.StructField("compustat_name", T.StringType()), *AAER_CASES.fields[3:], *AAER_REASONS.fields[1:]])

AAER_NAME_LINKS = _ddl([("aaer_name", "string"), ("compustat_name", "string")])

SIC_INDUSTRIES = _ddl([("sic_code", "string"), ("industry_name", "string"), ("division", "string")])

EMBEDDINGS = _ddl([("vec_id", "bigint"), ("embedding", "array<float>"), ("label", "int")])

SCHEMAS: dict[str, T.StructType] = {
    "firm_statements": FIRM_STATEMENTS,
    "eps_estimates": EPS_ESTIMATES,
    "aaer_cases": AAER_CASES,
    "aaer_reasons": AAER_REASONS,
    "aaer_name_links": AAER_NAME_LINKS,
    "sic_industries": SIC_INDUSTRIES,
    "embeddings": EMBEDDINGS,
}

# The six tables of the screening domain, in the order reports list them.
DOMAIN_TABLES = ["firm_statements", "eps_estimates", "aaer_cases", "aaer_reasons", "aaer_name_links", "sic_industries"]
