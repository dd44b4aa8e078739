"""Shared pieces of the DuckDB SQL that states what the queries return.

The SQL runs over the stored tables registered as views under their names
(ae_demo, ae_drug, ...).  It is written independently of the Spark code,
from the definitions in the query docstrings, and tests compare the two.
"""

from __future__ import annotations

WS = r"[\s\p{Z}\x0B\x85]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def norm(x: str, kind: str = "term") -> str:
    inner = f"lower({strip(x)})"
    if kind == "drug":
        inner = f"replace({inner}, '\\', '/')"
    return f"regexp_replace({inner}, '\\.$', '')"


def parse_date(x: str) -> str:
    d = f"try_strptime(nullif(regexp_extract({x}, '([0-9]{{8}})', 1), ''), '%Y%m%d')::date"
    return f"(CASE WHEN year({d}) BETWEEN 1678 AND 2261 THEN {d} END)"


def age_years(age: str = "age", cod: str = "age_cod") -> str:
    t = strip(age)
    num = f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END)"
    u = f"upper({strip(cod)})"
    return (f"(CASE WHEN {u} = 'MON' THEN {num} / 12.0 WHEN {u} = 'WK' THEN {num} / 52.0 "
            f"WHEN {u} = 'DY' THEN {num} / 365.0 WHEN {u} = 'HR' THEN {num} / 8760.0 "
            f"WHEN {u} = 'DEC' THEN {num} * 10.0 ELSE {num} END)")


LATEST = f"""latest AS (
  SELECT * FROM (
    SELECT d.*, row_number() OVER (PARTITION BY caseid
      ORDER BY {parse_date('fda_dt')} DESC NULLS LAST, primaryid DESC, quarter DESC) AS rn
    FROM ae_demo d) WHERE rn = 1)"""

CLEAN_DEMO = f"""{LATEST},
clean_demo AS (
  SELECT primaryid, caseid, {age_years()} AS age_years, sex, wt, fda_dt, event_dt, occr_country
  FROM latest WHERE {age_years()} IS NOT NULL)"""

CLEAN_DRUG = f"""ps_named AS (
  SELECT primaryid, caseid, drug_seq, {norm('drugname', 'drug')} AS drugname,
         lower({strip('prod_ai')}) AS prod_ai, dechal, rechal, quarter
  FROM ae_drug WHERE role_cod = 'PS'),
clean_drug AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY primaryid
      ORDER BY drug_seq ASC NULLS LAST, drugname, prod_ai ASC NULLS LAST, caseid, quarter DESC,
               dechal ASC NULLS LAST, rechal ASC NULLS LAST) AS rn
    FROM ps_named WHERE drugname IS NOT NULL AND drugname NOT IN ('', 'unknown')) WHERE rn = 1)"""

CLEAN_REAC = f"""clean_reac AS (
  SELECT primaryid, caseid, pt, quarter FROM (
    SELECT primaryid, caseid, {norm('pt')} AS pt, quarter FROM ae_reac)
  WHERE pt IS NOT NULL AND pt NOT IN ('', 'unknown'))"""

CLEAN_INDI = """clean_indi AS (
  SELECT primaryid, caseid, indi_drug_seq AS drug_seq, indi_pt FROM ae_indi)"""


def cohort(drug: str = "zorvelin", lo: float = 0, hi: float = 100) -> str:
    """CTEs clean_demo, clean_drug, clean_reac, clean_indi, cohort, reports, top_ind, comparator."""
    return f"""WITH {CLEAN_DEMO}, {CLEAN_DRUG}, {CLEAN_REAC}, {CLEAN_INDI},
matched AS (
  SELECT * FROM clean_drug
  WHERE contains(lower(drugname), '{drug}') OR coalesce(contains(lower(prod_ai), '{drug}'), false)),
eligible AS (
  SELECT m.primaryid, m.caseid, m.drug_seq, m.drugname, d.age_years, d.sex, d.event_dt
  FROM matched m JOIN clean_demo d USING (primaryid, caseid)
  WHERE d.age_years BETWEEN {lo} AND {hi}),
cohort AS (
  SELECT DISTINCT e.primaryid, e.caseid, e.drug_seq, e.drugname, e.age_years, e.sex, e.event_dt,
         i.indi_pt
  FROM eligible e LEFT JOIN clean_indi i USING (primaryid, caseid, drug_seq)),
reports AS (SELECT DISTINCT primaryid, caseid FROM cohort),
ind_counts AS (
  SELECT indi_pt, count(*) AS n FROM cohort WHERE indi_pt IS NOT NULL GROUP BY indi_pt),
top_ind AS (
  SELECT * FROM (
    SELECT indi_pt, n AS rows, row_number() OVER (ORDER BY n DESC, indi_pt) AS rank FROM ind_counts)
  WHERE rank <= 10 AND indi_pt <> 'Product used for unknown indication'),
comparator AS (
  SELECT DISTINCT d.primaryid FROM clean_drug d
  JOIN clean_indi i USING (primaryid, caseid, drug_seq)
  WHERE i.indi_pt IN (SELECT indi_pt FROM top_ind)
    AND d.primaryid NOT IN (SELECT primaryid FROM reports)),
comparator_all AS (
  SELECT DISTINCT primaryid FROM clean_drug
  WHERE primaryid NOT IN (SELECT primaryid FROM reports))"""


def cells(comp: str = "comparator", keep_zero: bool = False) -> str:
    """CTE cells (pt, a, b, c, d) following cohort()."""
    where_c = "" if keep_zero else "WHERE c > 0"
    return f""",
ev AS (SELECT DISTINCT primaryid, pt FROM clean_reac),
arms AS (SELECT primaryid, 1 AS arm FROM reports UNION ALL SELECT primaryid, 0 FROM {comp}),
sizes AS (SELECT count(*) FILTER (WHERE arm = 1) AS n1, count(*) FILTER (WHERE arm = 0) AS n0 FROM arms),
counted AS (
  SELECT pt, count(*) FILTER (WHERE arm = 1) AS a, count(*) FILTER (WHERE arm = 0) AS c
  FROM arms JOIN ev USING (primaryid) GROUP BY pt HAVING count(*) FILTER (WHERE arm = 1) > 0),
cells AS (
  SELECT pt, a, n1 - a AS b, c, n0 - c AS d FROM counted, sizes {where_c})"""
