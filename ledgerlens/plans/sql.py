"""Reference SQL shared by several queries: the cleaned enforcement table, the analyst
consensus and the labelled panel, written for any engine that reads the input tables
as views under their own names (tested against DuckDB)."""



def column_list(names: list[str], prefix: str = "") -> str:
    """Quoted, comma-separated column names (some item names, e.g. ``at``, are keywords)."""
    return ", ".join(f'{prefix}"{n}"' for n in names)


ENFORCEMENT_SQL = """
SELECT DISTINCT c.case_id, c.aaer_no, c.coname, l.compustat_name, c.yeara, c.fyr, c.release_date, c.cik,
       r.rev, r.rec, r.cogs, r.inv, r.res, r.debt, r.mkt_sec, r.inc_exp_se, r.asset, r.pay, r.liab,
       r.audit, r.bribes, r.disclosure, r.nodates, r.other, r.figure, r.explanation
FROM aaer_cases c
LEFT JOIN (SELECT DISTINCT aaer_name, compustat_name FROM aaer_name_links
           WHERE aaer_name IS NOT NULL AND compustat_name IS NOT NULL
             AND aaer_name <> 'AAER DATABASE IDENTIFIER') l
       ON l.aaer_name = c.coname
JOIN aaer_reasons r ON r.case_id = c.case_id
"""

CONSENSUS_SQL = """
SELECT oftic, TRY_CAST(substr(CAST(fpedats AS VARCHAR), 1, 4) AS INTEGER) AS fiscal_year,
       avg(value) AS eps_avg_ibes, count(value) AS estimates
FROM eps_estimates WHERE measure = 'EPS'
GROUP BY 1, 2
"""

PANEL_SQL = f"""
SELECT s.*, c.eps_avg_ibes,
       CAST(CASE WHEN e.yeara IS NULL THEN 0 ELSE 1 END AS DOUBLE) AS label
FROM firm_statements s
LEFT JOIN (SELECT DISTINCT compustat_name, yeara FROM ({ENFORCEMENT_SQL}) x
           WHERE compustat_name IS NOT NULL AND yeara IS NOT NULL) e
       ON e.compustat_name = s.conm AND e.yeara = s.fyear
LEFT JOIN ({CONSENSUS_SQL}) c ON c.oftic = s.tic AND c.fiscal_year = s.fyear
"""

# The fixed receivables-ratio score and its prediction at 0.2, over the panel.
SCORED_PANEL_SQL = f"""
SELECT p.*,
       CASE WHEN rect IS NOT NULL AND sale IS NOT NULL AND NOT isnan(rect) AND NOT isnan(sale)
                 AND sale > 0 AND rect >= 0 THEN least(rect / sale, 1.0) ELSE 0.0 END AS score
FROM ({PANEL_SQL}) p
"""
