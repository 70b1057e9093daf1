"""Small input tables built by the tests, written as Parquet into a scratch folder."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import shutil
import tempfile

import pandas as pd

REPORT_COLUMNS = [
    "api_well_number",
    "county",
    "company_name",
    "api_hole_number",
    "sidetrack_code",
    "completion_code",
    "well_type_code",
    "production_field",
    "well_status_code",
    "well_name",
    "town",
    "producing_formation",
    "months_in_production",
    "gas_produced_mcf",
    "water_produced_bbl",
    "oil_produced_bbl",
    "reporting_year",
    "new_georeferenced_column",
]

# Invented report rows: four wells with split reports, tokens and junk values.
GOLDEN_CSV = """API Well Number,County,Company Name,API Hole Number,Sidetrack Code,Completion Code,Well Type Code,Production Field,Well Status Code,Well Name,Town,Producing Formation,Months in Production,"Gas Produced, Mcf","Water Produced, bbl","Oil Produced, bbl",Reporting Year,New Georeferenced Column
31000000010000,North,"Acme, Inc.",00001,00,00,OD,F1,AC,A-1,UNK,Shale,12,"1,200",10,100,2009,
31000000010000,North,Beta,00001,00,00," od ",F1,in,A-1,UNK,Shale,14,0.5,,50,2009,
31000000010000,North,Gamma,00001,00,00,OD,F1,AC,A-1,UNK,Shale,12,300,5,75,2010,
31000000010000,North,Gamma,00001,00,00,OD,F1,PA,A-1,UNK,Shale,6,0,0,300,2012,
31000000020000,North,Not Applicable,00002,00,00,NL,Not Applicable,VP,B-0,UNK,Shale,,,,,2009,
31000000020000,North,Delta,00002,00,00,GD,F2,ZZ,B-1," UNK ",Shale,3,abc,NaN,20,2010,
31000000030000,South,Echo,00003,00,00,GD,F3,IN,,Oak,Sand,5,10,0,0,2010,
31000000030000,South,Foxtrot,00003,00,00,UNK,F3,AC,C-1,Oak,Sand,5,4,6,0,2010,
31000000040000,South,Golf,00004,00,00,GD,F4,NR,D-1,Oak,Sand,,0,99,0,2010,
31000000040000,South,Hotel,00004,00,00,GD,F4,SI,D-1,Oak,Sand,0,0,0,0,2010,
31000000040000,South,India,00004,00,00,GD,F4,TA,D-1,Oak,Sand,0,0,99,0,2012,
"""

STATUS = [("AC", "Active"), ("IN", "Inactive"), ("NR", "Not Reported"), ("PA", "Plugged & Abandoned"), ("VP", "Voided Permit"),
          ("UNK", "Unknown / Not Applicable"), ("SI", "Shut in"), ("TA", "Temporarily abandoned")]
TYPES = [("GD", "Gas Development"), ("OD", "Oil Development"), ("NL", "Not Listed"), ("UNK", "Unknown / Other")]


def golden_rows() -> pd.DataFrame:
    """The golden CSV as raw text rows, as the delivered-row table holds them."""
    rows = list(csv.reader(io.StringIO(GOLDEN_CSV)))[1:]
    df = pd.DataFrame(rows, columns=REPORT_COLUMNS)
    df = df.replace({"": None}).where(pd.notnull(df), None)
    df.insert(0, "received_at", dt.datetime(2013, 3, 1))
    df.insert(0, "line_no", range(2, len(df) + 2))
    df.insert(0, "source_file", "golden_2013.csv")
    return df


def write_tables(base_dir: str, well_filings: pd.DataFrame, extra: dict[str, pd.DataFrame] | None = None) -> str:
    """A data folder with the given report rows and the shared small tables of ``base_dir``."""
    out = tempfile.mkdtemp(prefix="petrofold-data-")
    for t in ["ingest_contract", "null_tokens", "check_suite"]:
        shutil.copyfile(os.path.join(base_dir, f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))
    pd.DataFrame(STATUS, columns=["status_code", "status_desc"]).to_parquet(os.path.join(out, "status_codes.parquet"))
    pd.DataFrame(TYPES, columns=["type_code", "type_desc"]).to_parquet(os.path.join(out, "type_codes.parquet"))
    wf = well_filings.copy()
    wf["received_at"] = pd.to_datetime(wf["received_at"]).astype("datetime64[us]")
    wf["line_no"] = wf["line_no"].astype("int64")
    for c in REPORT_COLUMNS + ["source_file"]:
        wf[c] = wf[c].astype("string")
    wf.to_parquet(os.path.join(out, "well_filings.parquet"))
    for name, df in (extra or {}).items():
        df.to_parquet(os.path.join(out, f"{name}.parquet"))
    return out
