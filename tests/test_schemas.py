"""Output types of the typed reports: money totals stay decimal(24,2), growth
percentages are doubles, quota amounts carry four decimals."""

from __future__ import annotations

import os

import pytest

from paystar import jobs

EXPECTED = {
    "surgeon_leaderboard": "national_rank:int,surgeon_name:string,specialty:string,state:string,city:string,"
                           "hospital_name:string,sales_district:string,company_name:string,total_paid_fmt:string,"
                           "payment_count:bigint,payment_type_count:bigint,largest_payment_fmt:string,"
                           "relationship_months:int,pct_rank:double",
    "monthly_trend": "year:int,month:int,month_name:string,month_short:string,quarter_name:string,month_start:date,"
                     "company_name:string,is_focal:boolean,monthly_total:decimal(24,2),"
                     "rolling_12mo_avg:decimal(28,6),active_surgeons:bigint,mom_growth_pct:double,"
                     "yoy_growth_pct:double",
    "quota_attainment": "sales_district:string,payment_year:int,actual_usd:decimal(24,2),"
                        "prior_year_usd:decimal(24,2),quota_usd:decimal(28,4),gap_to_quota_usd:decimal(29,4),"
                        "attainment_pct:double,quota_tier:string",
    "territory_scorecard_state": "state:string,payment_year:int,total_usd:decimal(24,2),"
                                 "prior_year_usd:decimal(24,2),yoy_growth_usd:decimal(25,2),yoy_growth_pct:double",
    "ytd_payments": "company_name:string,payment_year:int,payment_month:int,monthly_total:decimal(24,2),"
                    "ytd_total:decimal(24,2)",
    "build_fact_payments": "payment_key:bigint,company_key:int,surgeon_key:int,geo_key:int,date_key:int,"
                           "payment_usd:decimal(14,2),payment_type:string,payment_year:int,payment_month:int,"
                           "payment_quarter:int,device_name:string,record_id:string",
    "ingest_summary": "total_rows:bigint,companies:bigint,unique_surgeons:bigint,states:bigint,first_date:date,"
                      "last_date:date,total_usd:decimal(24,0)",
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_types(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    got = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == EXPECTED[name]
