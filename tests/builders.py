"""Small report stores written by tests; every row is made up for the test."""

import os

DEMO = ("primaryid bigint, caseid bigint, caseversion int, quarter string, age string, "
        "age_cod string, sex string, wt double, fda_dt string, event_dt string, "
        "occr_country string, occp_cod string, rept_cod string")
DRUG = ("primaryid bigint, caseid bigint, drug_seq int, role_cod string, drugname string, "
        "prod_ai string, route string, dechal string, rechal string, quarter string")
REAC = "primaryid bigint, caseid bigint, pt string, quarter string"
OUTC = "primaryid bigint, caseid bigint, outc_cod string, quarter string"
THER = ("primaryid bigint, caseid bigint, dsg_drug_seq int, start_dt string, end_dt string, "
        "dur string, dur_cod string, quarter string")
INDI = "primaryid bigint, caseid bigint, indi_drug_seq int, indi_pt string, quarter string"
RPSR = "primaryid bigint, caseid bigint, rpsr_cod string, quarter string"
HIER = ("pt_code string, hlt_code string, hlgt_code string, soc_code string, pt_name string, "
        "hlt_name string, hlgt_name string, soc_name string, soc_abbrev string, "
        "primary_soc_fg string")


def demo(pid, cid, age="40", cod="YR", fda="20240105", event="20231201", q="2024Q1", sex="F"):
    return (pid, cid, 1, q, age, cod, sex, None, fda, event, "US", "MD", "EXP")


def drug(pid, cid, seq, name, role="PS", ai=None, q="2024Q1"):
    return (pid, cid, seq, role, name, ai, None, None, None, q)
