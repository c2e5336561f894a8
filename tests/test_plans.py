"""The hot paths stay inside the JVM: Python sees at most the few records of unusual shape."""

from pyspark.sql import functions as F

from shelfmark.functions.xml_records import common_record
from shelfmark.operators import dublin_core as dc
from shelfmark.plans import dc as dc_plans
from shelfmark.plans import guides
from shelfmark.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def python_gets_unusual_records_only(plan: str) -> bool:
    return all("CASE WHEN NOT _common" in line for line in plan.splitlines() if "EvalPython" in line)


def test_nearly_all_records_are_parsed_in_the_jvm(spark, sf01):
    usual = (dc.oai_records(read_table(spark, sf01, "oai_envelopes")).where("record.document is not null")
             .agg(F.avg(common_record(F.col("record.document")).cast("int"))).first()[0])
    assert usual > 0.95


def test_dc_table_gives_python_unusual_records_only(spark, sf01):
    plan = plan_text(dc.dc_table(dc.parse_records(read_table(spark, sf01, "oai_envelopes"))))
    assert python_gets_unusual_records_only(plan) and "FileScan parquet" in plan


def test_envelope_validation_gives_python_unusual_records_only(spark, sf01):
    assert python_gets_unusual_records_only(plan_text(dc.validate_envelopes(read_table(spark, sf01, "oai_envelopes"))))


def test_facet_counts_give_python_unusual_records_only(spark, sf01):
    assert python_gets_unusual_records_only(plan_text(dc_plans.facet_counts(spark, sf01)))


def test_fetch_outcomes_combine_before_shuffle(spark, sf01):
    plan = plan_text(guides.fetch_outcomes_by_host(spark, sf01))
    assert "EvalPython" not in plan
    assert "partial_max" in plan and "partial_min" in plan


def test_list_checks_read_only_the_list(spark, sf01):
    plan = plan_text(guides.g.validate_list(read_table(spark, sf01, "guide_list")))
    assert "ReadSchema: struct<guide_id:bigint,guide_name:string,page_id:bigint,page_name:string,url:string>" in plan
